"""Tests for Avro decoding and encoding, checked against known bytes and the Avro Java library bundled with Spark.

The corrupt payloads in these tests are synthetic.
"""

import io
import json
import random
import struct

import pytest
from pyspark.errors import PySparkException

from logwharf.functions.avro_schema import RecordSchema
from logwharf.functions.avro_types import UnsupportedSchemaError
from logwharf.operators.decoding import (
    decode_avro,
    decode_framed,
    framed_to_json,
    parse_frames,
)
from logwharf.operators.encoding import encode_framed, flag_unencodable
from logwharf.registry import SchemaRegistry
from logwharf.schemas import PAGEVIEW_AVRO_SCHEMA
from logwharf.sinks.quarantine import read_quarantine, validate_batch
from logwharf.small_tables import create_local_df
from logwharf.sources.payloads import PlainAvro
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    REGISTRY_ROWS,
    avro,
    to_multiset,
    collect_by_offset,
    encode_frame,
    record,
    make_records_df,
    schema,
    make_records_df_from_values,
    write_rows,
)

REGISTRY = SchemaRegistry(REGISTRY_ROWS)
PAGEVIEW_SCHEMA = RecordSchema.parse(PAGEVIEW_AVRO_SCHEMA)

KNOWN_BODIES = {
    "02 0c557365725f31 0e506167655f3130": (1, "User_1", "Page_10"),
    "8e01 0c557365725f39 0e506167655f3432": (71, "User_9", "Page_42"),
    "01 00 00": (-1, "", ""),
    "feffffffffffffffff01 04c3a9 00": (LONG_MAX, "\xe9", ""),
    "ffffffffffffffffff01 00 00": (LONG_MIN, "", ""),
}

NESTED_SCHEMA = schema(("lines", {"type": "array", "items": "long"}))
ALL_TYPES_SCHEMA = schema(
    ("flag", "boolean"),
    ("small", "int"),
    ("large", "long"),
    ("single", "float"),
    ("precise", ["null", "double"]),
    ("raw", "bytes"),
    ("label", ["string", "null"]),
    ("maybe", ["null", "boolean"]),
    ("nothing", "null"),
    ("lone", ["long"]),
)


def read_pageview(body):
    """Decode an unframed pageview byte by byte, returning None if it is malformed."""
    stream = io.BytesIO(body)

    def read_bytes(count):
        if not 0 <= count <= len(body) - stream.tell():
            raise EOFError
        return stream.read(count)

    def read_long():
        bits = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            bits = (bits | byte % 128 << shift) % 2**64
            if byte < 128:
                return -(bits + 1) // 2 if bits % 2 else bits // 2
        raise EOFError

    try:
        pageview = (
            read_long(),
            read_bytes(read_long()).decode(errors="replace"),
            read_bytes(read_long()).decode(errors="replace"),
        )
    except EOFError:
        return None
    return None if stream.read() else pageview


def decode_with_reader_schema(spark, writer_fields, reader_fields, bodies):
    """Decode each body with the reader schema, returning its record or its failure reason."""
    registry = SchemaRegistry([(1, "t-value", 1, schema(*writer_fields))])
    frames_df = make_records_df_from_values(
        spark, [encode_frame(1) + body for body in bodies]
    )
    decoded_df = decode_framed(
        frames_df, registry, RecordSchema.parse(schema(*reader_fields))
    )
    return [
        row or reason
        for row, reason in zip(
            collect_by_offset(decoded_df, "record"),
            collect_by_offset(decoded_df, "reason"),
        )
    ]


def test_decodes_and_encodes_known_bodies(spark):
    bodies = [bytes.fromhex(hex_body) for hex_body in KNOWN_BODIES]
    assert collect_by_offset(
        decode_avro(make_records_df_from_values(spark, bodies), PAGEVIEW_AVRO_SCHEMA),
        "record",
    ) == list(KNOWN_BODIES.values())
    encoded_df = encode_framed(
        create_local_df(spark, KNOWN_BODIES.values(), PAGEVIEW_SCHEMA.table_schema()),
        "userid",
        PAGEVIEW_SCHEMA,
        -2,
    )
    assert to_multiset(encoded_df.select("msg_value")) == to_multiset(
        [(b"\x00\xff\xff\xff\xfe" + body,) for body in bodies]
    )


def test_accepts_padded_varints_up_to_ten_bytes(spark):
    bodies = [
        b"\x82" + b"\x80" * padding + b"\x00" + b"\x82\x80\x00u" + avro("p")
        for padding in (0, 8, 9)
    ]
    decoded_df = decode_avro(
        make_records_df_from_values(spark, bodies), PAGEVIEW_AVRO_SCHEMA
    )
    assert collect_by_offset(decoded_df, "record") == [
        (1, "u", "p"),
        (1, "u", "p"),
        None,
    ]


def test_flags_malformed_bodies_without_affecting_adjacent_rows(spark):
    valid_body = avro(1, "user", "page")
    truncated_bodies = [valid_body[:length] for length in range(len(valid_body))]
    malformed_bodies = [
        *truncated_bodies,
        valid_body + b"\0",
        avro(1, -1, "page"),
        avro(1, LONG_MAX, "page"),
        b"\xff" * 30,
        encode_frame(1, 1, "u", "p"),
    ]
    values = [
        value
        for malformed_body in malformed_bodies
        for value in (malformed_body, valid_body)
    ] + [None]
    decoded_df = decode_avro(
        make_records_df_from_values(spark, values).coalesce(1), PAGEVIEW_AVRO_SCHEMA
    )
    assert collect_by_offset(decoded_df, "reason") == ["bad_body", None] * len(
        malformed_bodies
    ) + [None]
    assert collect_by_offset(decoded_df, "record") == [None, (1, "user", "page")] * len(
        malformed_bodies
    ) + [None]


@pytest.mark.parametrize("only_value", [None, b""])
def test_handles_batch_with_only_null_or_empty_value(spark, only_value):
    assert collect_by_offset(
        decode_avro(
            make_records_df_from_values(spark, [only_value]), PAGEVIEW_AVRO_SCHEMA
        ),
        "record",
    ) == [None]


def test_all_types_match_avro_java_library(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.random() < 0.5,
            rng.randrange(-(2**31), 2**31) >> rng.randrange(32),
            rng.randrange(LONG_MIN, LONG_MAX) >> rng.randrange(64),
            rng.randrange(-4000, 4000) / 8,
            rng.choice([None, rng.gauss(0, 1e9), float("inf")]),
            rng.randbytes(rng.choice([0, 3, 200])),
            rng.choice([None, "", "\U0001f331" * 40]),
            rng.choice([None, True, False]),
            None,
            row_id,
        )
        for row_id in range(60)
    ]
    record_schema = RecordSchema.parse(ALL_TYPES_SCHEMA)
    encoded_df = encode_framed(
        create_local_df(spark, rows, record_schema.table_schema()),
        "lone",
        record_schema,
        1,
    )
    bodies = [
        value[5:]
        for (value,) in encoded_df.orderBy("lone").select("msg_value").collect()
    ]

    java_avro = spark._jvm.org.apache.avro
    java_reader = java_avro.generic.GenericDatumReader(
        java_avro.Schema.Parser().parse(ALL_TYPES_SCHEMA)
    )
    for row, body in zip(rows, bodies):
        decoder = java_avro.io.DecoderFactory.get().binaryDecoder(body, None)
        java_record = java_reader.read(None, decoder)
        assert decoder.isEnd()
        assert (
            tuple(
                java_record.get(i).array() if i == 5 else java_record.get(i)
                for i in (0, 1, 2, 3, 4, 5)
            )
            == row[:6]
        )
        assert tuple(json.loads(java_record.toString()).values())[6:] == row[6:]
    assert (
        collect_by_offset(
            decode_avro(make_records_df_from_values(spark, bodies), ALL_TYPES_SCHEMA),
            "record",
        )
        == rows
    )


def test_fuzzed_bodies_match_reference_decoder(spark):
    rng = random.Random(2)
    bodies = []
    for _ in range(25_000):
        body = bytearray(
            avro(
                rng.choice([0, LONG_MIN, 10**12]), "u" * rng.choice([0, 3, 70]), "page"
            )
        )
        index = rng.randrange(len(body))
        body[index : index + rng.randrange(2)] = rng.choices(
            b"\0\1\2\x7f\x80\x86\xff", k=rng.randrange(3)
        )
        bodies.append(bytes(body))
    expected = [read_pageview(body) for body in bodies]
    assert 5000 < expected.count(None) < 20_000
    assert (
        collect_by_offset(
            decode_avro(
                make_records_df_from_values(spark, bodies).coalesce(1),
                PAGEVIEW_AVRO_SCHEMA,
            ),
            "record",
        )
        == expected
    )


def test_decodes_nested_unframed_values(spark):
    records_df = make_records_df_from_values(
        spark, [avro(2, 7, 8, 0), avro(2, 7), None]
    )
    assert collect_by_offset(PlainAvro(NESTED_SCHEMA).decode(records_df), "record") == [
        ([7, 8],),
        None,
        None,
    ]
    assert collect_by_offset(
        PlainAvro(NESTED_SCHEMA).to_json(records_df), "value_json"
    ) == ['{"lines":[7,8]}', None, None]


def test_flat_schema_can_evolve_to_add_nested_field(spark, framed):
    nested_schema = schema(
        ("id", "long"), ("lines", {"type": "array", "items": "long"}, [3])
    )
    versions = [
        (76, "orders-value", 1, schema(("id", "int"))),
        (77, "orders-value", 2, nested_schema),
    ]
    write_rows(framed.registry_path, "schema_registry", versions)
    values = [
        encode_frame(76, 1),
        encode_frame(77, 2, 0),
        encode_frame(77, 2),
        encode_frame(1, 5, "u", "p"),
        encode_frame(9001),
        b"",
        None,
    ]
    decoded_df = framed.decode(make_records_df_from_values(spark, values), "orders")
    assert collect_by_offset(decoded_df, "record") == [(1, [3]), (2, [])] + [None] * 5
    assert collect_by_offset(decoded_df, "reason") == [
        None,
        None,
        "bad_body",
        "incompatible",
        "unknown_schema",
        "too_short",
        None,
    ]
    multi_topic_df = make_records_df(
        spark, [record(0, values[0], topic="orders"), record(1, values[3])]
    )
    expected_json = [
        '{"id":1,"lines":[3]}',
        '{"viewtime":5,"userid":"u","pageid":"p","referrer":"direct"}',
    ]
    assert (
        collect_by_offset(framed.to_json(multi_topic_df), "value_json") == expected_json
    )


def test_parses_frames_without_decoding_bodies(spark):
    frames_df = parse_frames(
        make_records_df_from_values(
            spark,
            [
                encode_frame(-2) + b"xy",
                encode_frame(2**31 - 1),
                b"",
                b"\1\0\0\0",
                b"\1\0\0\0\1",
                None,
            ],
        )
    )
    assert collect_by_offset(frames_df, "schema_id") == [
        -2,
        2**31 - 1,
        None,
        None,
        None,
        None,
    ]
    assert collect_by_offset(frames_df, "body") == [b"xy", b"", None, None, None, None]
    assert collect_by_offset(frames_df, "reason") == [
        None,
        None,
        "too_short",
        "too_short",
        "bad_magic",
        None,
    ]


def test_all_schema_versions_resolve_to_latest(spark):
    values = [
        encode_frame(1, 5, "u", "p"),
        encode_frame(2, 5, "u", "p", ""),
        encode_frame(-7, "p", 0, 1, 30, "u", 5),
        None,
    ]
    decoded_df = decode_framed(
        make_records_df_from_values(spark, values),
        REGISTRY,
        REGISTRY.schema("pageviews"),
    )
    expected = [
        (5, "u", "p", "direct", None),
        (5, "u", "p", "", None),
        (5, "u", "p", "direct", 30),
        None,
    ]
    assert collect_by_offset(validate_batch(decoded_df), "record") == expected


def test_reports_first_error_as_failure_reason(spark):
    registry = SchemaRegistry([*REGISTRY_ROWS, (77, "orders-value", 1, NESTED_SCHEMA)])
    reason_by_payload = {
        b"\1": "too_short",
        b"\1\0\0\0\1": "bad_magic",
        encode_frame(9001, 1): "unknown_schema",
        encode_frame(77, 0): "unsupported_schema",
        encode_frame(512, "p"): "bad_body",
        encode_frame(300, 1, "u", "p", "r", 2): "bad_body",
        encode_frame(300, 1, "u", "p", "r", -1): "bad_body",
        encode_frame(512, "p", 3): "incompatible",
    }
    decoded_df = decode_framed(
        make_records_df_from_values(spark, reason_by_payload),
        registry,
        registry.schema("pageviews"),
    )
    assert collect_by_offset(decoded_df, "reason") == list(reason_by_payload.values())
    with pytest.raises(UnsupportedSchemaError, match="lines"):
        registry.schema("orders")
    with pytest.raises(LookupError, match="absent-value"):
        registry.schema("absent")


def test_type_promotions(spark):
    writer_fields = [
        ("a", "int"),
        ("b", "long"),
        ("c", "float"),
        ("d", "string"),
        ("e", "bytes"),
    ]
    reader_fields = [
        ("a", "double"),
        ("b", "float"),
        ("c", "double"),
        ("d", "bytes"),
        ("e", "string"),
    ]
    body = avro(3, -4) + struct.pack("<f", 0.5) + avro("text", b"\xff")
    assert decode_with_reader_schema(spark, writer_fields, reader_fields, [body]) == [
        (3.0, -4.0, 0.5, b"text", "\ufffd")
    ]
    assert decode_with_reader_schema(
        spark, [("a", "long")], [("a", "int")], [avro(1)]
    ) == ["incompatible"]


def test_unions_resolve_by_writer_branch(spark):
    nullable_fields = [("a", ["null", "long"])]
    bodies = [avro(0), avro(1, 9)]
    assert decode_with_reader_schema(
        spark, nullable_fields, [("a", "long", 0)], bodies
    ) == ["incompatible", (9,)]
    assert decode_with_reader_schema(
        spark, nullable_fields, [("a", ["null", "int"])], bodies
    ) == [(None,), "incompatible"]
    assert decode_with_reader_schema(
        spark, nullable_fields, [("a", ["long", "null"], 7)], bodies
    ) == [(None,), (9,)]


def test_applies_defaults_and_matches_field_names_case_sensitively(spark):
    added_fields = [
        ("A", "string", "it's \\ \xe9"),
        ("b", "bytes", "\xff"),
        ("c", "boolean", True),
        ("d", "double", 1e-3),
    ]
    reader_fields = [("z", "long", LONG_MIN), *added_fields]
    expected = (LONG_MIN, "it's \\ \xe9", b"\xff", True, 1e-3)
    assert decode_with_reader_schema(
        spark, [("a", "string")], reader_fields, [avro("lower")]
    ) == [expected]


def test_resolves_renamed_field_by_alias(spark):
    renamed_field = {"name": "url", "type": "string", "aliases": ["pageid"]}
    reader_schema = RecordSchema.parse(
        json.dumps({"type": "record", "name": "Example", "fields": [renamed_field]})
    )
    decoded_df = decode_framed(
        make_records_df_from_values(spark, [encode_frame(1, 5, "u", "p")]),
        REGISTRY,
        reader_schema,
    )
    assert collect_by_offset(decoded_df, "record") == [("p",)]


def test_json_output_uses_writer_schema(spark):
    values = [
        encode_frame(-7, 'a"\\\t/\xe9', 0, 0, "", LONG_MIN),
        encode_frame(512, "p", 3),
        None,
        b"\0",
    ]
    assert collect_by_offset(
        framed_to_json(make_records_df_from_values(spark, values), REGISTRY),
        "value_json",
    ) == [
        '{"pageid":"a\\"\\\\\\t/\xe9","seen":false,"dwell_ms":null,"userid":"","viewtime":-9223372036854775808}',
        '{"pageid":"p","count":3}',
        "",
        None,
    ]


def test_invalid_value_fails_job_by_default_despite_downstream_filter(spark):
    validated_df = validate_batch(
        decode_avro(
            make_records_df_from_values(spark, [avro(1, "u", "p"), b"\2"]),
            PAGEVIEW_AVRO_SCHEMA,
        )
    )
    for df in (validated_df, validated_df.where("record.pageid = 'p'")):
        with pytest.raises(
            PySparkException,
            match="bad_body topic=pageviews msg_partition=0 msg_offset=1",
        ):
            df.count()


def test_quarantine_returns_full_record_without_duplicates(spark, quarantine):
    decoded_df = decode_avro(
        make_records_df_from_values(spark, [avro(1, "u", "p"), b"\2", None]),
        PAGEVIEW_AVRO_SCHEMA,
    )
    validate_batch(decoded_df, quarantine)
    assert collect_by_offset(validate_batch(decoded_df, quarantine), "msg_offset") == [
        0,
        2,
    ]
    assert to_multiset(read_quarantine(spark, quarantine)) == to_multiset(
        [(*record(1, b"\2"), "bad_body")]
    )


def test_valid_input_writes_no_quarantine_files(spark, quarantine):
    validate_batch(
        decode_avro(
            make_records_df_from_values(spark, [avro(1, "u", "p")]),
            PAGEVIEW_AVRO_SCHEMA,
        ),
        quarantine,
    )
    assert read_quarantine(spark, quarantine).inputFiles() == []


def test_encoding_rejects_null_required_field(spark):
    df = create_local_df(spark, [(1, "u", None)], PAGEVIEW_SCHEMA.table_schema())
    assert flag_unencodable(df, PAGEVIEW_SCHEMA).first().reason == "null_pageid"
    with pytest.raises(PySparkException, match="required field pageid is null"):
        encode_framed(df, "userid", PAGEVIEW_SCHEMA, 1).collect()
