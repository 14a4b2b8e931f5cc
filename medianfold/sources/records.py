"""The contribution record: its 21 positional fields and the readers for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 fields of a delivered contribution record, in file order.
RECORD_FIELDS = [
    "cmte_id", "amndt_ind", "rpt_tp", "transaction_pgi", "image_num", "transaction_tp",
    "entity_tp", "name", "city", "state", "zip_code", "employer", "occupation",
    "transaction_dt", "transaction_amt", "other_id", "tran_id", "file_num", "memo_cd",
    "memo_text", "sub_id",
]

# The header line some files open with: the field names upper-cased, joined by '|'.
HEADER_FIELDS = [f.upper() for f in RECORD_FIELDS]

# The five fields both reports use.
USED_FIELDS = ["cmte_id", "zip_code", "transaction_dt", "transaction_amt", "other_id"]

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

# A stored feed: arrival position, the 21 text fields and delivery metadata.
FEED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True)]
    + list(RECORD_SCHEMA.fields)
    + [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("batch_no", T.IntegerType(), True),
        T.StructField("ingest_ts", T.TimestampNTZType(), True),
    ]
)

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("src_file", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored parquet table `name` in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, name: str = "contributions") -> DataFrame:
    """A stored feed of contribution records (seq, the 21 fields, src_file, batch_no,
    ingest_ts), read with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str, name: str = "contribution_lines") -> DataFrame:
    """Stored raw lines (line_id, src_file, line_no, line)."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{folder.rstrip('/')}/{name}.parquet")
