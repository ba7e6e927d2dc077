"""Default-value and update rules with statistics recomputed per row, as if rows were submitted one at a time.

The batch rules compute each statistic once, before the batch. Here it is a running aggregate ordered by ``seq``.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from backlot.functions.draws import random_bits
from backlot.functions.numbers import WIDE_MONEY_TYPE, rounded_quotient
from backlot.operators.columns import project
from backlot.operators.joins import flag_matches, lookup
from backlot.operators.numbering import add_row_numbers
from backlot.operators.settling import settle
from backlot.operators.windows import (
    OrderedGroups,
    next_non_null,
    max_before,
    previous_non_null,
    sum_before,
)
from backlot.rules import executives
from backlot.rules.stars import random_gender
from backlot.session import get_shuffle_partitions
from backlot.sources.catalogue import Catalogue
from backlot.sources.schemas import EXEC_COLUMNS
from backlot.sources.scratch import materialize, materialize_with_count, write_measured

# Sentinel seq values that sort before and after all others.
BEGINNING, FOREVER = -(2**63), 2**63 - 1

# Bounds on the new stars per task (one segment): enough to justify a histogram copy, few enough to fit in memory.
SHORTEST_STRETCH, LONGEST_STRETCH = 5_000, 250_000
# Histogram cells that a minimum-size segment justifies; a larger histogram requires a larger segment.
CELLS_PER_MIN_SEGMENT = 5_000
DAYS_PER_BLOCK = 256


def fill_lengths_sequentially(movies: DataFrame, movie: DataFrame) -> DataFrame:
    """Fill null lengths with the running average of stored and earlier new movies, including imputed lengths."""

    def get_sum_and_count(rows: DataFrame) -> list[Column]:
        return [
            lit(value or 0).cast("long")
            for value in rows.agg(F.sum("length"), F.count("length")).first()
        ]

    def recompute(converged: DataFrame, rows: DataFrame) -> DataFrame:
        converged_total, converged_count = get_sum_and_count(converged)
        running_sums = {
            "total": sum_before("length"),
            "count": sum_before(isnotnull("length").cast("int")),
        }
        average = rounded_quotient(
            total + converged_total + col("total"),
            count + converged_count + col("count"),
        )
        with_sums = OrderedGroups.of(rows, [], ["seq"]).add(**running_sums).rows
        return with_sums.withColumn("recomputed", coalesce("sent", average.cast("int")))

    total, count = get_sum_and_count(movie)
    initial = {
        "sent": col("length"),
        "length": coalesce("length", rounded_quotient(total, count).cast("int")),
    }
    return settle(movies.withColumns(initial), "length", "seq", recompute).select(
        movies.columns
    )


def fill_genders_sequentially(
    stars: DataFrame, moviestar: DataFrame, seed: int, follow_youngest: bool
) -> DataFrame:
    """Fill null genders with the most frequent gender among younger stars, both stored and earlier in the batch.

    With ``follow_youngest``, the gender of the youngest star so far takes precedence, unless it is null. New stars are
    split into segments processed in parallel, each starting from a histogram of all preceding stars. A segment has
    roughly at least as many stars as a histogram has cells, so the histogram copies grow no faster than the input.
    """
    (numbered, count), day = add_row_numbers(stars, ["seq"], "turn"), unix_date(
        "birthdate"
    )
    stored = project(
        moviestar.dropna(subset="birthdate"),
        "gender",
        day=day,
        stretch=lit(0).cast("long"),
    )
    stored, stored_cells = materialize_with_count(
        stored.groupBy("day", "gender", "stretch").count()
    )
    cell_count = max(
        stored_cells, numbered.select("birthdate", "gender").distinct().count(), 1
    )
    min_size = SHORTEST_STRETCH * math.ceil(cell_count / CELLS_PER_MIN_SEGMENT)
    segment_size = min(
        max(math.ceil(count / get_shuffle_partitions(stars.sparkSession)), min_size),
        LONGEST_STRETCH,
    )
    segment_count = max(math.ceil(count / segment_size), 1)

    def recompute(converged: DataFrame, rows: DataFrame) -> DataFrame:
        # Replicate each cell's running count to every later segment, up to the next one that increments the cell.
        cell = Window.partitionBy("day", "gender").orderBy("stretch")
        increments = converged.unionByName(rows).where(col("stretch") < segment_count)
        increments = increments.groupBy("day", "gender", "stretch").count()
        histograms = (
            stored.unionByName(increments)
            .withColumns(
                {
                    "count": F.sum("count").over(cell),
                    "until": lead("stretch", 1, segment_count).over(cell),
                }
            )
            .withColumn("stretch", explode(sequence(col("stretch") + 1, "until")))
        )
        return rows.join(_genders_by_stretch(rows, histograms, follow_youngest), "turn")

    initial = project(
        numbered,
        "turn",
        gender=coalesce("gender", random_gender(seed)),
        sent="gender",
        day=day,
        coin=random_gender(seed),
        lot=random_bits(seed, "gender tie", "name"),
        stretch=ceil(col("turn") / segment_size),
    )
    imputed = settle(initial, "gender", "stretch", recompute).select("turn", "gender")
    return numbered.drop("gender").join(imputed, "turn").select(stars.columns)


def _genders_by_stretch(
    rows: DataFrame, histograms: DataFrame, follow_youngest: bool
) -> DataFrame:
    """Return ``(turn, recomputed)``: the genders in each segment, imputed from the histogram of preceding stars."""

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def impute_segment(stars: pd.DataFrame, histogram: pd.DataFrame) -> pd.DataFrame:
        stars = stars.sort_values("turn")
        days = np.union1d(histogram["day"], stars["day"])
        old_days = np.searchsorted(days, histogram["day"])
        new_days = np.searchsorted(days, stars["day"])
        genders = [
            None,
            *sorted({*histogram["gender"], *stars["sent"], *stars["coin"]} - {None}),
        ]
        code = {gender: index for index, gender in enumerate(genders)}

        # Count stars per day and per block of days, so that summing over all later days takes few additions.
        by_day = np.zeros(
            ((len(days) // DAYS_PER_BLOCK + 1) * DAYS_PER_BLOCK, len(genders)),
            dtype=np.int64,
        )
        by_day[old_days, [code[gender] for gender in histogram["gender"]]] = histogram[
            "count"
        ]
        by_block = by_day.reshape(-1, DAYS_PER_BLOCK, len(genders)).sum(axis=1)

        codes, fallbacks = (
            np.array([code[gender] for gender in stars[name]], np.int64)
            for name in ("sent", "coin")
        )
        max_day_before = np.maximum.accumulate([old_days.max(initial=0), *new_days])
        tiebreakers = stars["lot"].to_numpy()
        counted_until = 0
        # Iterate only over stars with a null gender; all rows since the previous iteration are counted in bulk.
        for idx in np.flatnonzero(codes == code[None]):
            uncounted = slice(counted_until, idx)
            counted_until = idx
            np.add.at(by_day, (new_days[uncounted], codes[uncounted]), 1)
            np.add.at(
                by_block, (new_days[uncounted] // DAYS_PER_BLOCK, codes[uncounted]), 1
            )
            if (
                follow_youngest
                and (youngest := np.flatnonzero(by_day[max_day_before[idx]])).size
            ):
                codes[idx] = youngest[tiebreakers[idx] % youngest.size]
            if codes[idx] == code[None]:
                day = new_days[idx]
                block = new_days[idx] // DAYS_PER_BLOCK
                younger = by_day[day + 1 : (block + 1) * DAYS_PER_BLOCK].sum(
                    axis=0
                ) + by_block[block + 1 :].sum(axis=0)
                modes = np.flatnonzero(younger == younger.max())
                codes[idx] = (
                    modes[tiebreakers[idx] % modes.size]
                    if younger.any()
                    else fallbacks[idx]
                )
        return pd.DataFrame(
            {
                "turn": stars["turn"],
                "recomputed": np.array(genders, dtype=object)[codes],
            }
        )

    segments = rows.groupBy("stretch").cogroup(histograms.groupBy("stretch"))
    return segments.applyInPandas(impute_segment, "turn bigint, recomputed string")


def _fill_networths_sequentially(history: DataFrame) -> DataFrame:
    """Fill each ``is_gap`` row with the maximum net worth as of its ``seq``; values are valid from there to ``until``.

    The running maximum is correct as long as some executive still has that value. At the first gap where it is stale,
    the values that have expired are finalized and set aside, and the remaining gaps are filled again.
    """
    restart_seq = BEGINNING
    networth = col("networth")
    expired = []
    while True:
        is_pending = col("is_gap") & (col("seq") >= restart_seq)
        is_active = col("until") >= col("next_gap")
        rows = (
            OrderedGroups.of(history, [], ["seq"])
            .add(next_gap=next_non_null(when(is_pending, col("seq"))))
            .add(highest=max_before(when(is_active & ~is_pending, networth)))
            .derive(networth=when(is_pending, col("highest")).otherwise(networth))
            .add(
                holder=max_before(
                    when(is_active & networth.isNotNull(), struct(networth, "until"))
                )
            )
            .rows
        )
        is_stale = is_pending & (col("holder.until") < col("seq"))
        filled, metrics = write_measured(
            rows, restart=F.min(when(is_stale, col("seq")))
        )
        history = filled.select(history.columns)
        restart_seq = metrics["restart"]
        if restart_seq is None:
            return reduce(DataFrame.unionByName, expired, history)
        expired.append(history.where(col("until") < restart_seq))
        history = history.where(col("until") >= restart_seq)


def _flag_networth_increases(cat: Catalogue, updates: DataFrame) -> DataFrame:
    """Return each update's resulting ``networth``, flagged ``is_rich`` if above the old value and running average."""
    history = cat.movieexec.unionByName(updates, allowMissingColumns=True).select(
        "seq", "certno", "networth"
    )
    history = (
        OrderedGroups.of(history, "certno", ["seq"])
        .add(until=next_non_null("seq"))
        .rows
    )
    history = history.withColumns(
        {
            "until": coalesce("until", lit(FOREVER)),
            "is_gap": isnotnull("seq") & isnull("networth"),
        }
    )
    history = _fill_networths_sequentially(history)
    by_exec = OrderedGroups.of(history, "certno", ["seq"]).add(
        old=previous_non_null(struct("networth"))
    )
    new = col("networth")
    old = col("old.networth")
    running_totals = OrderedGroups.of(by_exec.rows, [], ["seq"]).add(
        total=sum_before((zeroifnull(new) - zeroifnull(old)).cast(WIDE_MONEY_TYPE)),
        count=sum_before(new.isNotNull().cast("int") - old.isNotNull().cast("int")),
    )
    is_rich = (new > old) & (new * col("count") > col("total"))
    return project(
        running_totals.rows.dropna(subset="seq"),
        "seq",
        "networth",
        is_rich=is_rich.eqNullSafe(True),
    )


def apply_update_rules_sequentially(
    cat: Catalogue, updates: DataFrame, seed: int
) -> DataFrame:
    """Apply the four rules to updates of existing executives, with each update seeing all earlier ones in the batch.

    The maximum and average net worth are running values, and a president replaced at their last studio loses the role.
    The result includes the ``studioname`` that an executive is assigned if ``promoted``.
    """
    flagged = updates.drop("networth").join(
        _flag_networth_increases(cat, updates), "seq"
    )
    flagged = flag_matches(
        flagged,
        project(cat.movie, certno="producerno").distinct(),
        "certno",
        "produces",
    )
    flagged = materialize(
        executives.build_studio_pool(cat).pick(
            flagged, executives.studio_assignment_draw(seed)
        )
    )
    is_promoted = col("is_rich") & ~col("has_role")

    def recompute(converged: DataFrame, rows: DataFrame) -> DataFrame:
        # Derive each president's term from this iteration's promotions, then check who held a role at each update.
        promotions = (
            converged.unionByName(rows)
            .where(is_promoted)
            .select("studioname", "certno", "seq")
            .dropna()
        )
        posts = promotions.unionByName(
            project(cat.studio, studioname="name", certno="presno"),
            allowMissingColumns=True,
        )
        terms = (
            OrderedGroups.of(posts, "studioname", ["seq"])
            .add(until=next_non_null("seq"))
            .rows
        )
        terms = project(terms, "certno", "seq", until=coalesce("until", lit(FOREVER)))
        events = OrderedGroups.of(
            rows.unionByName(terms, allowMissingColumns=True),
            "certno",
            ["seq", "until"],
        )
        update_rows = events.add(presides_until=max_before("until")).rows.where(
            isnull("until")
        )
        is_president = (col("presides_until") >= col("seq")).eqNullSafe(True)
        return update_rows.withColumn("recomputed", col("produces") | is_president)

    initial = flag_matches(flagged, executives.role_holders(cat), "certno", "has_role")
    resolved = settle(initial, "has_role", "seq", recompute).withColumn(
        "promoted", is_promoted
    )
    stored = project(cat.movieexec, "certno", start=executives.before_image_struct())
    by_exec = executives.with_previous_images(
        OrderedGroups.of(lookup(resolved, stored, "certno"), "certno", ["seq"])
    )
    result = executives.tag_actor_address(
        executives.guard_sequential_renames(by_exec), executives.get_actor_names(cat)
    )
    return result.select("seq", *EXEC_COLUMNS, "promoted", "studioname")
