"""Raw exports: declared schemas, header binding and landing.

The four exports arrive as files keyed by header.  Text cells are read as
text and never guessed; only the numeric columns of the ad and traffic
exports are typed, with try_cast so a stray value becomes null instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.sources.storage import write_version

BILLING = "billing_orders"
TRIALS = "trial_signups"
ADS = "ad_daily"
WEB = "site_traffic"
TABLES = [BILLING, TRIALS, ADS, WEB]

# Declared columns per export: name -> type of the landed raw table.
RAW_SCHEMAS = {
    BILLING: {
        "row_id": "bigint", "email": "string", "package_name": "string", "business_name": "string",
        "validity": "string", "ordered_at": "string", "amount": "string", "order_type": "string",
        "city": "string",
    },
    TRIALS: {"row_id": "bigint", "email": "string", "created_at": "string", "agent": "string", "city": "string"},
    ADS: {
        "row_id": "bigint", "date": "string", "campaign": "string", "impressions": "bigint",
        "clicks": "bigint", "cost": "double",
    },
    WEB: {
        "row_id": "bigint", "date": "string", "page_type": "string", "device": "string",
        "landing_page": "string", "sessions": "bigint", "engaged_sessions": "bigint",
        "engagement_rate": "double", "avg_session_duration": "double", "form_cta_clicks": "bigint",
    },
}

# Columns an export may lack; they land as all null.
OPTIONAL_COLUMNS = {TRIALS: ["agent"], WEB: ["form_cta_clicks"]}

# Header names of the original order and trial sheets, mapped to ours.
SOURCE_HEADERS = {
    BILLING: {
        "用户邮箱": "email", "套餐名": "package_name", "业务名": "business_name", "有效期": "validity",
        "下单时间": "ordered_at", "金额": "amount", "类型": "order_type", "用户城市": "city",
    },
    TRIALS: {"邮箱": "email", "创建时间": "created_at", "代理商": "agent", "城市": "city"},
}


class MissingColumnError(ValueError):
    """A required column is absent from an export."""


def required_columns(table: str) -> list[str]:
    optional = set(OPTIONAL_COLUMNS.get(table, []))
    return [c for c in RAW_SCHEMAS[table] if c not in optional]


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Bind columns by header, check required ones, default optional ones.

    Known columns are cast to their declared types (text stays text,
    exactly as written); extra columns pass through unchanged.
    """
    renames = {k: v for k, v in SOURCE_HEADERS.get(table, {}).items() if k in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    missing = [c for c in required_columns(table) if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table}: missing required columns {missing}")
    schema = RAW_SCHEMAS[table]
    current = dict(df.dtypes)
    cols = []
    for name, typ in schema.items():
        if name not in df.columns:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif current[name] == typ:
            cols.append(F.col(name))
        elif typ == "string":
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name).cast("string").try_cast(typ).alias(name))
    extras = [F.col(c) for c in df.columns if c not in schema]
    return df.select(*cols, *extras)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV cells exactly as typed: quoted commas, doubled quotes and line breaks stay, and a blank cell is ''.

    Cells may hold line breaks, so one task cuts each file into rows.  They are spread right after that, and all further
    work runs in parallel; very large exports should still come as several files.
    """
    cells = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
    return cells.hint("rebalance").na.fill("")


def read_export(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one export, a file or a folder of files (parquet, or CSV with a header row, all text)."""
    raw = read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return conform_schema(raw, table)


def export_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def read_exports(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the four exports found in a folder as <table>.<fmt>."""
    return {t: read_export(spark, export_path(folder, t, fmt), t, fmt) for t in TABLES}


def ingest_raw_exports(
    spark: SparkSession, inputs: dict[str, str], out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Land every export unchanged as a typed raw table under out_dir.

    Each run writes a new finished version of every table and readers take
    the newest, so a rerun replaces the landed tables and never doubles rows.  Returns one row per table with the number of rows landed.
    """
    counts = []
    for table in TABLES:
        df = read_export(spark, inputs[table], table, fmt)
        landed_path = write_version(spark, df, f"{out_dir.rstrip('/')}/{table}")
        landed = spark.read.parquet(landed_path)
        counts.append(landed.select(F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# DuckDB statement: the landed row count of every export.
INGEST_RAW_EXPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in TABLES
)
