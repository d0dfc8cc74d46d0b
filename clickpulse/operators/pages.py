"""Page flow: visits, direct page-to-page steps, funnel conversion and page paths.

Rows of a session are ordered by ``action_time`` (as stored), ties by
``page_id``; every consecutive pair of rows is one step.  Pairs are formed over
all rows before any filtering, so a detour 1 -> 9 -> 2 holds no 1 -> 2 step.

Sessions are skewed (a crawler can hold a large share of all rows), so steps are
found in two levels instead of one window per session:

1. rows are cut into chunks by the minute of ``action_time``; a window per
   (session, chunk) pairs each row with the next one inside its chunk;
2. only the first and last row of each chunk go on to a second, small window per
   session that links each chunk's last row to the next chunk's first row.

A long session is thus spread over many tasks.  Because the chunk is a prefix of
the sort key, chunk order and row order agree for any text in ``action_time``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


FUNNEL_PAGES = (1, 2, 3, 4, 5, 6, 7)
CHUNK_PREFIX = 16  # 'yyyy-MM-dd HH:mm'


def page_visits(actions: DataFrame) -> DataFrame:
    """Number of actions on each page (``page_id``, ``visits``)."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


def _chunks(actions: DataFrame, keys: list[str]) -> DataFrame:
    """Rows as (keys, _t, _p, _chunk), one chunk per minute."""
    return actions.select(*keys, F.col("action_time").alias("_t"), F.col("page_id").alias("_p"),
                          F.substring("action_time", 1, CHUNK_PREFIX).alias("_chunk"))


def page_steps(actions: DataFrame, keys: Sequence[str] = ("session_id",)) -> DataFrame:
    """Every direct step inside each ``keys`` group: ``*keys, from_page, to_page``.

    A group of n rows gives n - 1 steps.  Steps inside a chunk come from one
    window pass; the first and last row of every chunk come from a partial
    aggregate (min and max of ``(action_time, page_id)``), and a window over
    those few rows per group links consecutive chunks.
    """
    keys = list(keys)
    rows = _chunks(actions, keys)
    w = Window.partitionBy(*keys, "_chunk").orderBy("_t", "_p")
    inside = (
        rows.select(*keys, F.col("_p").alias("from_page"), F.lead("_p").over(w).alias("to_page"))
        .where(F.col("to_page").isNotNull())
    )
    ends = rows.groupBy(*keys, "_chunk").agg(
        F.min(F.struct("_t", "_p")).alias("_first"), F.max(F.struct("_t", "_p")).alias("_last")
    )
    w2 = Window.partitionBy(*keys).orderBy("_chunk")
    across = (
        ends.select(*keys, F.col("_last._p").alias("from_page"), F.lead("_first._p").over(w2).alias("to_page"))
        .where(F.col("to_page").isNotNull())
    )
    return inside.unionByName(across)


def page_transitions(actions: DataFrame) -> DataFrame:
    """Every direct page-to-page step of every session: ``session_id, from_page, to_page``."""
    return page_steps(actions, ["session_id"])


def _funnel_pairs(spark, pages: Sequence[int]) -> DataFrame:
    pairs = sorted({(int(a), int(b)) for a, b in zip(pages, pages[1:])})
    return spark.createDataFrame(pairs, "from_page bigint, to_page bigint")


def _with_rates(hops: DataFrame, visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    return hops.join(visits, [*keys, "from_page"], "inner").select(
        *keys, "from_page", "to_page", "hops", "visits",
        (F.col("hops").cast("double") / F.col("visits")).alias("rate"),
    )


def page_transition_matrix(actions: DataFrame) -> DataFrame:
    """Hops, source-page visits and rate for every observed (from_page, to_page) step."""
    hops = page_steps(actions).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("hops"))
    visits = page_visits(actions).withColumnRenamed("page_id", "from_page")
    return _with_rates(hops, visits, [])


def page_conversion(actions: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """Conversion along the funnel ``pages``: one row per adjacent pair that occurs.

    ``visits`` counts every action on the source page, including those that end
    a session; ``rate`` = ``hops / visits``.
    """
    spark = actions.sparkSession
    pairs = F.broadcast(_funnel_pairs(spark, pages))  # bounded by the length of ``pages``
    hops = (
        page_steps(actions)
        .join(pairs, ["from_page", "to_page"], "left_semi")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hops"))
    )
    visits = page_visits(actions.where(F.col("page_id").isin(list(pages)))).withColumnRenamed(
        "page_id", "from_page"
    )
    return _with_rates(hops, visits, [])


def page_conversion_by_day(actions: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """Funnel conversion computed separately per calendar ``day`` of ``action_time``.

    Steps are formed within (session, day), so a session crossing midnight
    contributes no step between its two days.
    """
    spark = actions.sparkSession
    with_day = actions.withColumn(
        "day", F.try_to_date(F.substring("action_time", 1, 10), "yyyy-MM-dd")
    )
    pairs = F.broadcast(_funnel_pairs(spark, pages))
    hops = (
        page_steps(with_day, ["session_id", "day"])
        .join(pairs, ["from_page", "to_page"], "left_semi")
        .groupBy("day", "from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hops"))
    )
    visits = (
        with_day.where(F.col("page_id").isin(list(pages)))
        .groupBy("day", F.col("page_id").alias("from_page"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return _with_rates(hops, visits, ["day"])


def session_page_path_chunks(actions: DataFrame) -> DataFrame:
    """Each session's visited pages in order, one row per minute (``session_id, chunk, pages``).

    Concatenating a session's rows in ``chunk`` order gives its full path, while
    no single row has to hold a whole crawler session.
    """
    rows = _chunks(actions, ["session_id"])
    return rows.groupBy("session_id", F.col("_chunk").alias("chunk")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_t", "_p"))), lambda r: r["_p"]).alias("pages")
    )


def session_page_paths(actions: DataFrame) -> DataFrame:
    """Each session's visited pages in order (``session_id``, ``pages``).

    Pages are first gathered and sorted per (session, minute) in parallel; the
    per-session step only concatenates the sorted lists.  The list of a session
    is one row, so it must fit in a task's memory; ``session_page_path_chunks``
    keeps rows bounded.
    """
    pieces = session_page_path_chunks(actions)
    return pieces.groupBy("session_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("chunk").alias("c"), F.col("pages").alias("ps")))),
                lambda x: x["ps"],
            )
        ).alias("pages")
    )

# Equivalent SQL (DuckDB, over the raw ``user_actions`` table) --------------------------------------

_STEPS_SQL = """
steps AS (
    SELECT session_id, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM user_actions),
visits AS (SELECT page_id AS from_page, count(*)::BIGINT AS visits FROM user_actions GROUP BY 1)"""

PAGE_VISITS_SQL = "SELECT page_id, count(*)::BIGINT AS visits FROM user_actions GROUP BY page_id"

PAGE_TRANSITIONS_SQL = f"""
WITH {_STEPS_SQL}
SELECT session_id, from_page, to_page FROM steps WHERE to_page IS NOT NULL
"""

PAGE_TRANSITION_MATRIX_SQL = f"""
WITH {_STEPS_SQL},
hops AS (SELECT from_page, to_page, count(*)::BIGINT AS hops FROM steps WHERE to_page IS NOT NULL GROUP BY ALL)
SELECT h.from_page, h.to_page, h.hops, v.visits, h.hops / v.visits AS rate
FROM hops h JOIN visits v USING (from_page)
"""

PAGE_CONVERSION_SQL = f"""
WITH {_STEPS_SQL},
hops AS (
    SELECT from_page, to_page, count(*)::BIGINT AS hops FROM steps
    WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY ALL)
SELECT h.from_page, h.to_page, h.hops, v.visits, h.hops / v.visits AS rate
FROM hops h JOIN visits v USING (from_page)
"""

PAGE_CONVERSION_BY_DAY_SQL = """
WITH days AS (SELECT *, CAST(substr(action_time, 1, 10) AS DATE) AS day FROM user_actions),
steps AS (
    SELECT day, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id, day ORDER BY action_time, page_id) AS to_page
    FROM days),
visits AS (SELECT day, page_id AS from_page, count(*)::BIGINT AS visits FROM days GROUP BY ALL),
hops AS (
    SELECT day, from_page, to_page, count(*)::BIGINT AS hops FROM steps
    WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY ALL)
SELECT h.day, h.from_page, h.to_page, h.hops, v.visits, h.hops / v.visits AS rate
FROM hops h JOIN visits v USING (day, from_page)
"""

SESSION_PAGE_PATHS_SQL = """
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages
FROM user_actions GROUP BY session_id
"""

SESSION_PAGE_PATH_CHUNKS_SQL = f"""
SELECT session_id, substr(action_time, 1, {CHUNK_PREFIX}) AS chunk, list(page_id ORDER BY action_time, page_id) AS pages
FROM user_actions GROUP BY ALL
"""
