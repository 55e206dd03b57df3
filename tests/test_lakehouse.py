from tapelake.plans import lakehouse, monitoring
from tapelake.sources.lake import Lake
from tapelake.sources.landing import Landing
from tapelake.sources.tables import (
    CATALOGUE,
    GOLD_KPIS,
    METRICS_HISTORY,
    ML_MODELS,
    Grain,
)
from tapelake.sources.warehouse import Warehouse
from tests.builders import values


def test_full_rerun_overwrites_tables_with_same_row_counts(spark, small_data, tmp_path):
    landing = Landing(spark, small_data)
    warehouse = Warehouse.embedded(spark)
    counts = []
    for batch_id in ("monday", "tuesday"):
        lake = Lake(spark, str(tmp_path), batch_id, grain=Grain.YEAR)
        lakehouse.run_pipeline(lake, landing, warehouse=warehouse)
        counts.append(
            values(monitoring.batch_metrics(lake), "layer", "table_name", "row_count")
        )
    assert counts[0] == counts[1] and len(counts[0]) == 7

    tables = [CATALOGUE[f"{layer}.{name}"] for layer, name, _ in counts[0]] + [
        ML_MODELS
    ]
    for df in [
        warehouse.read(GOLD_KPIS),
        *(lake.read(t, lineage=True) for t in tables),
    ]:
        assert set(values(df, "batch_id")) == {"tuesday"}
    assert (
        values(lake.read(METRICS_HISTORY), "batch_id")
        == ["monday"] * 7 + ["tuesday"] * 7
    )
