"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``: ``sensor_messages``
(the message log), ``sensor_points`` (the point store) and
``training_readings`` (the labelled training table). Report parameters are
keyword arguments with the defaults of the monthly review (``REVIEW_AS_OF``).
Jobs that write output put it in a fresh folder under the shared
``spark.checkpoint.dir``.

Several reports have a DuckDB statement beside their code (``<name>.sql``) that
states the same result over views named after the tables; ``duckdb_sql``
returns it.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)


# Views the statements read: the tables with their instants as UTC wall-clock
# timestamps, matching the session-zone (UTC) timestamps the jobs return.
UTC_VIEWS = {
    "points_utc": "SELECT * REPLACE (CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS time) "
                  "FROM sensor_points",
    "messages_utc": "SELECT * REPLACE (CAST(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
                    "AS timestamp) FROM sensor_messages",
}


def _expand(name: str) -> str | None:
    path = os.path.join(HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    for part in re.findall(r"\{\{(\w+)\}\}", text):
        inner = _expand(part).rstrip().rstrip(";")
        text = text.replace("{{" + part + "}}", "(\n" + inner + "\n)")
    return text


def duckdb_sql(name: str) -> str | None:
    """The DuckDB statement stating what job ``name`` returns, if it has one.

    A statement may use another one as a subquery by writing ``{{other}}``; all
    read the tables through ``UTC_VIEWS``.
    """
    text = _expand(name)
    if text is None:
        return None
    lines = text.splitlines()
    head = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    views = ",\n".join(f"{v} AS ({q})" for v, q in UTC_VIEWS.items()
                        if re.search(rf"\b{v}\b", body))
    if views and body[:4].upper() == "WITH":
        body = "WITH " + views + ",\n" + body[4:].lstrip()
    elif views:
        body = "WITH " + views + "\n" + body
    return "\n".join(head + [body]) + "\n"


def duckdb_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))
