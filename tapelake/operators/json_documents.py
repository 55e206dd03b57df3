"""Strict parsing of untrusted JSON objects that contain an array of records."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The field name is random so that input cannot spoof the sentinel.
_SENTINEL_FIELD = f"frame_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class DocumentSchema:
    """A JSON document's array field name, record schema and other top-level fields."""

    list_name: str
    record: str
    other_fields: tuple[str, ...] = ()

    def parse(self, raw_json: Column, element_type: str) -> Column:
        """Wrap a JSON string in an array with a trailing sentinel, then parse it.

        Spark ignores anything after the first JSON value. With the wrapper, trailing content
        either causes a syntax error or displaces the sentinel.
        """
        fields = ", ".join(
            [*self.other_fields, f"{self.list_name} array<{element_type}>"]
        )
        wrapped = F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            raw_json,
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        )
        schema = f"{_SENTINEL_FIELD} array<struct<{fields}, {_SENTINEL_FIELD} boolean>>, misfit string"
        return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def with_parsed_document(
    df: DataFrame, json_column: str, schema: DocumentSchema
) -> DataFrame:
    """Replace `json_column` with the struct `document`, null unless it is a single JSON object.

    Values of the wrong type become null, and non-object records keep their position with null
    fields. `from_json` would discard the whole array for such a record, so the few documents
    that do not match the schema are reparsed record by record.
    """

    def parse_record(element: Column, masked_element: Column) -> Column:
        # With escapes masked, an object still has quotes, but a string that encodes one does not.
        is_object = F.coalesce(masked_element.contains('"'), F.lit(True))
        return F.when(
            is_object, F.from_json(element, schema.record, _STRICT_JSON_OPTIONS)
        )

    is_corrupt = F.col("typed.misfit").isNotNull()
    list_name = schema.list_name
    fallback_inputs = {
        "loose": F.col(json_column),
        "blanked": F.regexp_replace(json_column, r"\\.", "_"),
    }
    reparsed = F.col("loose").withField(
        list_name,
        F.zip_with(f"loose.{list_name}", f"blanked.{list_name}", parse_record),
    )
    # `explode` blocks predicate pushdown, which would otherwise parse every document again.
    return (
        df.withColumn(
            "typed", schema.parse(F.col(json_column), f"struct<{schema.record}>")
        )
        .withColumns(
            {
                key: F.when(is_corrupt, schema.parse(fallback_inputs[key], "string"))
                for key in fallback_inputs
            }
        )
        .withColumns({key: _unwrap_document(key) for key in fallback_inputs})
        .withColumn(
            "document",
            F.when(is_corrupt, reparsed).otherwise(_unwrap_document("typed")),
        )
        .withColumn("document", F.col("document").dropFields(_SENTINEL_FIELD))
        .drop("typed", *fallback_inputs, json_column)
        .withColumn("document", F.explode(F.array("document")))
    )


def _unwrap_document(parsed_column: str) -> Column:
    values = F.col(parsed_column)[_SENTINEL_FIELD]
    return F.when(F.get(values, 1)[_SENTINEL_FIELD], F.get(values, 0))
