"""Tests for JSON document parsing. The malformed documents are synthetic."""

from tapelake.operators.json_documents import DocumentSchema, with_parsed_document
from tests.builders import table

SCHEMA = DocumentSchema("data", "p double, v double", ("type string",))


def parse(*payloads) -> list:
    df = with_parsed_document(
        table("place int, text string", enumerate(payloads)), "text", SCHEMA
    )
    return [row.document for row in sorted(df.collect(), key=lambda row: row.place)]


def test_document_is_null_unless_input_is_single_valid_json_object(spark):
    invalid = [
        None,
        "",
        "null",
        "7",
        "<html>",
        '[{"type": "a"}]',
        '{"type": "a", "data": [{"p": 1}',
        '{"type": "a", "data": [{"p": 1}]',
        '{"type": "a"} trailing',
        '{"type": "a"}}',
        '{"type": "a"}{"type": "b"}',
        '{"type": "a"},{"type": "b"}',
        '{"type": "a"},"x":1',
        '{"type": "a"},{}],"x":[1',
        '{"type": "a"}]}',
        "{'type': 'a'}",
        '{"type": "a", "data": [{"p": NaN}]}',
        '{"type": "a", "data": [{"p": 1,}]}',
        '{"type": "a", "data": [{"p": 01}]}',
        '{"type": "a", "data": [{"p": oops}], "more": 1}',
    ]
    assert dict(zip(invalid, parse(*invalid))) == dict.fromkeys(invalid)


def test_type_mismatch_does_not_affect_other_fields_or_records(spark):
    [document] = parse(
        '{"data": [{"p": "1", "v": 2}, 5, [1], null, {"p": true}, {"p": 3, "v": {}}], "type": "a"}'
    )
    assert document.type == "a"
    records = [tuple(record or (None, None)) for record in document.data]
    assert records == [(None, 2.0), *[(None, None)] * 4, (3.0, None)]


def test_missing_or_non_array_records_field_is_null(spark):
    payloads = [
        '{"type": "a"}',
        '{"data": null, "type": "a"}',
        ' {"data": {"p": 1}, "type": "a"}\n',
    ]
    assert [tuple(document) for document in parse(*payloads)] == [("a", None)] * 3


def test_duplicate_key_or_stringified_record_does_not_affect_other_records(spark):
    [document] = parse(
        r'{"data": [5, {"p": 1, "s": "a", "s": "\"b"}, "{\"p\": 9}", {"p": 2}]}'
    )
    assert [record and record.p for record in document.data] == [None, 1, None, 2]
