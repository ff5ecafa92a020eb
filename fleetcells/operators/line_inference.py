"""Infer which line a terminal serves from its GPS positions.

Buses on a line visit nearly the same grid cells. Each terminal's set of cells is reduced to MinHash
bands (Broder, 1997), so that terminals with similar sets share many buckets. Each bucket votes for
the most common line among its *other* terminals. Terminals are never compared pairwise, so a depot
or hub that all of them visit adds no cost.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, row_number

from fleetcells.operators.directory import with_line
from fleetcells.operators.joins import skew_join
from fleetcells.operators.tracks import located
from fleetcells.runtime import materialize

MIN_FIXES = 20
CELLS_PER_DEGREE = 500
N_HASHES = 48


def _compute_terminal_signatures(readings: DataFrame) -> DataFrame:
    """Return one row per terminal with enough fixes: `n_fixes` and the MinHash `buckets` of its grid cells."""
    cell = expr(
        f"xxhash64(floor(jd * {CELLS_PER_DEGREE}), floor(wd * {CELLS_PER_DEGREE})) AS cell"
    )
    visits = located(readings).select("reading_id", "zdbh", cell).distinct()
    minhashes = ", ".join(f"min(xxhash64(cell, {seed}))" for seed in range(N_HASHES))
    bands = f"transform(minima, (least, n) -> xxhash64(n, least, minima[(n + 1) % {N_HASHES}])) AS buckets"
    return (
        visits.groupBy("zdbh")
        .agg(count("*").alias("n_fixes"), expr(f"array({minhashes}) AS minima"))
        .filter(col("n_fixes") >= MIN_FIXES)
        .selectExpr("zdbh", "n_fixes", bands)
    )


def _votes(members: DataFrame) -> DataFrame:
    """Compute each bucket's leave-one-out vote for each of its terminals, weighted by agreement among the others.

    Excluding one terminal can only promote the runner-up, so the top two lines per bucket give the exact vote.
    """
    line_counts = (
        members.filter("xlmc IS NOT NULL")
        .groupBy("bucket", "xlmc")
        .agg(count("*").alias("n"))
    )
    rank = row_number().over(
        Window.partitionBy("bucket").orderBy(desc("n"), desc("xlmc"))
    )
    top_lines = line_counts.withColumn("place", rank).filter("place <= 2").drop("place")
    totals = line_counts.groupBy("bucket").agg(F.sum("n").alias("n_listed"))
    buckets = top_lines.groupBy("bucket").agg(
        expr("collect_list(struct(n, xlmc AS line)) AS leaders")
    )
    leave_one_out = "transform(leaders, each -> struct(each.n - int(each.line <=> xlmc) AS n, each.line AS line))"
    return (
        skew_join(members, buckets.join(totals, "bucket"), ["bucket"])
        .selectExpr(
            "zdbh",
            f"array_max({leave_one_out}) AS best",
            "n_listed - int(xlmc IS NOT NULL) AS n_others",
        )
        .filter("best.n > 0")
        # Integer sums are order-independent, so tie-breaking is deterministic across runs.
        .selectExpr(
            "zdbh", "best.line", "best.n * 1000000 div (n_others + 1) AS weight"
        )
    )


def infer_lines(readings: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Return each terminal's listed line and the line predicted from other terminals (null if there are no votes)."""
    terminals = materialize(with_line(_compute_terminal_signatures(readings), bus_info))
    members = terminals.select("zdbh", "xlmc", explode("buckets").alias("bucket"))
    scores = _votes(members).groupBy("zdbh", "line").agg(F.sum("weight").alias("score"))
    predicted = scores.groupBy("zdbh").agg(
        expr("max(struct(score, line)).line AS predicted_xlmc")
    )
    return terminals.selectExpr("zdbh", "n_fixes", "xlmc AS listed_xlmc").join(
        predicted, "zdbh", "left"
    )
