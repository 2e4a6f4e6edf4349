"""Live observation messages: topic records in, flat observation rows out.

A record carries a binary ``value`` holding UTF-8 JSON
``{"location": {...}, "current": {...}}``.  Decoding uses ``from_json`` with
the fixed message schema in permissive mode: a field that is missing, null
or of another JSON type becomes NULL on its own, and a payload that is not a
JSON object gives a row of NULLs.  Both still flow into the flat tables.

The same functions serve batch and streaming DataFrames.  Records come from
a broker (:func:`broker_records`) or from an archive of the topic stored as
Parquet with the broker's record columns (:func:`archived_records`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schemas import (
    MESSAGE_SCHEMA,
    OBSERVATION_COLUMNS,
    OBSERVATION_LEAVES,
    PROCESSED_COLUMNS,
    RECORD_SCHEMA,
)

RECORD_ID_COLUMNS = ("topic", "partition", "offset")


def _with_variant_text(kind: T.DataType) -> T.DataType:
    """``kind`` with its text fields declared as variants, which keep the type
    that a value had in the JSON."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variant_text(f.dataType)) for f in kind.fields])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


_LENIENT_SCHEMA = _with_variant_text(MESSAGE_SCHEMA)

# Parsed behind each payload, to tell whether the payload was whole: the parser
# ignores what follows a complete value.  No place has this latitude.
_END_LATITUDE = 1000.0
_END = f'{{"location":{{"lat":{_END_LATITUDE}}}}}'
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _leaf(value: Column, path: tuple[str, ...]) -> Column:
    """A decoded field; text fields are NULL unless the JSON value was text, and
    numbers beyond the range of their type are NULL."""
    kind = MESSAGE_SCHEMA
    for name in path:
        kind = kind[name].dataType
    if isinstance(kind, T.DoubleType):
        return F.when(F.abs(value) < float("inf"), value)
    if not isinstance(kind, T.StringType):
        return value
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def decode_observations(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 33 flattened fields of every record, one row per record.

    ``keep`` names record columns (such as ``topic``, ``partition`` and
    ``offset``) carried in front of the fields.  Text is kept exactly as sent.

    The parsed message passes through a one-row generator (``inline`` of a
    one-element array).  Without it the optimizer pushes filters on decoded
    fields, such as the windows' test for a usable event time, below the
    projection by copying the parse into the filter, and every payload is
    parsed twice."""
    payload_and_end = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f",{_END}]"))
    both = F.from_json(payload_and_end, T.ArrayType(_LENIENT_SCHEMA), _STRICT_JSON)
    row = F.struct(*[F.col(c) for c in keep], both.alias("_both"))
    read = records.select(F.inline(F.array(row)))
    whole = (F.size("_both") == 2) & (F.get("_both", F.lit(1))["location"]["lat"] == _END_LATITUDE)
    parsed = read.select(*keep, F.when(whole, F.get("_both", F.lit(0))).alias("_message"))
    leaves = [
        _leaf(F.col("_message." + ".".join(path)), path).alias(name)
        for path, name, _ in OBSERVATION_LEAVES
    ]
    return parsed.select(*keep, *leaves)


def trim_observations(observations: DataFrame) -> DataFrame:
    """The processed layout: every observation without the condition icon and
    condition code (31 columns).  All-NULL rows stay."""
    return observations.select(*PROCESSED_COLUMNS)


def all_fields_null(columns=OBSERVATION_COLUMNS) -> Column:
    """True when every observation field of the row is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def _nest(schema: T.StructType, prefix: tuple[str, ...], flat_of: dict) -> Column:
    fields = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            fields.append(_nest(field.dataType, path, flat_of).alias(field.name))
        else:
            fields.append(F.col(flat_of[path]).alias(field.name))
    return F.struct(*fields)


def encode_observations(observations: DataFrame) -> DataFrame:
    """Messages for the observation topic: a fresh random UUID ``key`` and the
    JSON ``value`` rebuilt with the original nesting and field names.

    Rows with every field NULL are skipped; repeated rows give repeated
    messages.  NULL fields are left out of the JSON, which decodes back to
    NULL, so decoding a value returns exactly its row."""
    flat_of = {path: name for path, name, _ in OBSERVATION_LEAVES}
    value = F.to_json(_nest(MESSAGE_SCHEMA, (), flat_of))
    return observations.where(~all_fields_null()).select(
        F.expr("uuid()").alias("key"), value.alias("value")
    )


def archived_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the records of a topic archive: a Parquet file or folder with the
    broker's record columns (``key``, ``value``, ``topic``, ``partition``,
    ``offset``, ``timestamp``, ``timestampType``).

    New files added to a folder are picked up by later micro-batches."""
    # Files count as new however old they are, so a backfilled archive is read.
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob that matches only ``path`` lets the file source take a single
    # file as well as a folder.
    path = path.rstrip("/")
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def broker_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a topic from a Kafka broker, from the earliest offset by default.

    Needs the Spark Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def publish_to_broker(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``(key, value)`` messages, such as :func:`encode_observations`
    output, to a Kafka topic.  Needs the Spark Kafka connector."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def _leaf_sql(path: tuple[str, ...], dtype: T.DataType) -> str:
    """SQL reading one message leaf from JSON text ``v``: NULL when missing,
    null, or of another JSON type."""
    at = "$." + ".".join(path)
    kind = f"json_type(v, '{at}')"
    if isinstance(dtype, T.StringType):
        return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(v, '{at}') END"
    if isinstance(dtype, T.IntegerType):
        return (
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(v, '{at}') AS INTEGER) END"
        )
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
        f"THEN CAST(json_extract(v, '{at}') AS DOUBLE) END"
    )


# The decoded records in plain SQL over a view ``observation_messages``:
# record id columns, then the 33 fields.
DECODED_OBSERVATIONS_SQL = """
SELECT topic, "partition", "offset",
       {leaves}
FROM (
    SELECT topic, "partition", "offset",
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS v
    FROM observation_messages
) AS payloads
""".format(
    leaves=",\n       ".join(
        f"{_leaf_sql(path, dtype)} AS {name}" for path, name, dtype in OBSERVATION_LEAVES
    )
)

PARSE_OBSERVATIONS_SQL = f"""
SELECT {", ".join(OBSERVATION_COLUMNS)} FROM ({DECODED_OBSERVATIONS_SQL}) AS decoded
"""

TRIM_OBSERVATIONS_SQL = f"""
SELECT {", ".join(PROCESSED_COLUMNS)} FROM ({DECODED_OBSERVATIONS_SQL}) AS decoded
"""


__all__ = [
    "RECORD_ID_COLUMNS",
    "all_fields_null",
    "archived_records",
    "broker_records",
    "decode_observations",
    "encode_observations",
    "publish_to_broker",
    "trim_observations",
]
