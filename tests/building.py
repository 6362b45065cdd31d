"""Builders for small input tables and HTML pages. All content is synthetic test data."""

import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas

# Force small tables to use the same execution paths as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is an input table name or a DDL string."""
    columns = dict(
        column.split() for column in schemas.INPUTS.get(schema, schema).split(",")
    )
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet. Any missing from ``tables`` are written empty."""
    for name in schemas.INPUTS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_input_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def timestamp_at(hours: float) -> datetime.datetime:
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00 UTC."""
    return datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def title_url(external_id: str) -> str:
    return f"https://films.example/title/tt{external_id}/"


def plot_url(external_id: str) -> str:
    return title_url(external_id) + "plotsummary"


def title_page(title: str, missing_field: str | None = None) -> str:
    """Build the HTML for a title page, optionally omitting one field."""
    fragments = {
        "title": f"<h1>{title}</h1>",
        "release_year": '<a class="muted link">1999</a>',
        "runtime": "<ul><li>PG</li><li>1h 30m</li></ul>",
        "score": '<div><span class="score">7.5</span></div>',
        "genres": '<div class="chips"><a><span class="chip">Drama</span></a></div>',
        "poster": '<div class="media"><img srcset="s,1.jpg 190w, l,2.jpg 380w"></div>',
    }
    template = (
        '<div class="hero">{title}{release_year}{runtime}{score}</div>{genres}{poster}'
    )
    return "<h1>Site</h1>" + template.format(
        **{**fragments, missing_field or "nothing": ""}
    )


def plot_page(summary: str) -> str:
    return f'<ul id="plots"><li><p>{summary}</p></li><li><p>Another plot.</p></li></ul>'


def expected_page_record(external_id: str, title: str, summary: str) -> tuple:
    """Return the record expected from parsing ``title_page`` and ``plot_page``."""
    return (external_id, title, "1999", "l,2.jpg", "7.5", summary, "1h 30m", ["Drama"])


def make_scraped_record(
    record_id: int, external_id: str, title: str | None, **overrides
) -> tuple:
    """Build a ``scraped_records`` row, using defaults for fields not in ``overrides``."""
    defaults = {
        "release_year": "1995",
        "poster": "p.jpg",
        "score": "6.5",
        "summary": "A plot.",
        "runtime": "2h",
        "genres": ["Drama"],
    }
    return (record_id, external_id, title, *{**defaults, **overrides}.values())
