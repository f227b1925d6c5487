"""Mixing sources to target weights by proportionate-fair scheduling.

Documents of a source are cut into blocks. With weight w, block k of a source may
run from slot k/w and must run before slot (k+1)/w; in each slot the released block
with the earliest deadline runs. At any slot every source is less than one block away
from its share. When a source runs out, the others share its slots by their weights.

The order repeats after as many slots as the weights add up to, so that one period per
set of remaining sources is worked out from the source counts; Spark places the rows.
"""

from __future__ import annotations

import heapq
import json
import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from roadcast.operators.sizing import collect_bounded

#: Rows that one numbering task sorts, on average; hot sources are numbered in many tasks.
ROWS_PER_TASK = 20_000
MAX_SOURCES = 10_000
#: Slots after which the order of the sources must repeat.
MAX_PERIOD = 1_000_000
_PHASES = "array<struct<source:string,phases:array<struct<first:bigint,slot:bigint,period:bigint,slots:array<bigint>>>>>"


def one_period(weights: dict[str, int], slots: int | None = None) -> list[str]:
    """The source that runs in each slot of a period (or of its first ``slots``), earliest deadline first."""
    total, order = sum(weights.values()), []
    ready: list[tuple[int, str, int]] = []
    released = defaultdict(list, {0: [(-(-total // w), s, 0) for s, w in weights.items()]})
    for slot in range(total if slots is None else min(slots, total)):
        for block in released.pop(slot, ()):
            heapq.heappush(ready, block)
        _, source, k = heapq.heappop(ready)
        order.append(source)
        w, k = weights[source], k + 1
        if k < w:
            released[max(slot + 1, k * total // w)].append((-(-(k + 1) * total // w), source, k))
    return order


def phases(blocks: dict[str, int], weights: dict[str, int]) -> dict[str, list[dict]]:
    """Per source, the stretches of the schedule; a new one begins when a source's turn comes that has run out.

    ``first`` is the source's first block in it, ``slot`` the stretch's first slot, ``slots``
    the source's slots within a period. No slots are worked out beyond the stretch's end."""
    out: dict[str, list[dict]] = {s: [] for s in blocks}
    left, start = {s: n for s, n in blocks.items() if n}, 0
    while left:
        shared = math.gcd(*(weights[s] for s in left))
        share = {s: weights[s] // shared for s in left}
        rounds = min(n // share[s] for s, n in left.items())
        order = one_period(share, None if rounds else sum(left.values()) + 1)
        rest = {s: n - rounds * share[s] for s, n in left.items()}
        more = 0
        while more < len(order) and rest[order[more]]:
            rest[order[more]] -= 1
            more += 1
        slots = defaultdict(list)
        for i, s in enumerate(order if rounds else order[:more]):
            slots[s].append(i)
        for s in slots:
            out[s].append({"first": blocks[s] - left[s], "slot": start, "period": sum(share.values()), "slots": slots[s]})
        start += rounds * len(order) + more
        left = {s: n for s, n in rest.items() if n}
    return out


def whole_weights(weights: dict[str, float], sources: list[str], default: float) -> dict[str, int]:
    """Weights as the smallest whole numbers in exactly the same proportions; 0.1 counts as a tenth, as it is written."""
    given = {s: Fraction(str(weights.get(s, default))) for s in sources}
    if min(given.values()) <= 0:
        raise ValueError("weights must be above zero")
    scale = math.lcm(*(w.denominator for w in given.values()))
    whole = {s: int(w * scale) for s, w in given.items()}
    shared = math.gcd(*whole.values())
    if sum(whole.values()) // shared > MAX_PERIOD:
        raise ValueError(f"the order of these weights repeats only after more than {MAX_PERIOD} slots; give them fewer digits")
    return {s: w // shared for s, w in whole.items()}


def mix(docs: DataFrame, weights: dict[str, float], default_weight: float = 1, block_rows: int = 16,
        id_col: str = "doc_id", source_col: str = "source", position: str = "position") -> DataFrame:
    """``docs`` with a column ``position`` (bigint): sorted by it, sources alternate by weight.

    No row is dropped or repeated; positions are unique and leave gaps only behind the
    last, incomplete block of a source. Within a source the order is a fixed shuffle by id.
    Rows with a null source form a source of their own; a source without a given weight has
    ``default_weight``. A column of ``docs`` named as ``position`` is replaced."""
    spark, columns = docs.sparkSession, [c for c in docs.columns if c != position]
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    counts = {r[0]: r[1] for r in collect_bounded(docs.groupBy(source.alias("s")).count(), MAX_SOURCES, "the list of sources")}
    if not counts:
        return docs.select(*columns, F.lit(None).cast("bigint").alias(position))
    tasks = max(1, sum(counts.values()) // ROWS_PER_TASK)
    whole = whole_weights({f"={s}" if s is not None else "": w for s, w in weights.items()}, list(counts), default_weight)
    plan = phases({s: -(-n // block_rows) for s, n in counts.items()}, whole)
    plan_json = json.dumps([{"source": s, "phases": p} for s, p in plan.items()])

    row = F.struct(*columns)
    keyed = docs.select(row.alias("row"), source.alias("source"), F.xxhash64(F.col(id_col)).alias("shuffled"))
    keyed = keyed.withColumn("part", F.pmod("shuffled", F.lit(tasks)).cast("int"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("source", "part").count().select(
        "source", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    schedule = spark.range(1).select(F.inline(F.from_json(F.lit(plan_json), _PHASES)))
    within = Window.partitionBy("source", "part").orderBy("shuffled", F.col(f"row.{id_col}"))
    numbered = (keyed.withColumn("n", F.row_number().over(within) - 1)
                .join(starts, ["source", "part"])
                .withColumn("n", F.col("n") + F.col("start"))
                .join(F.broadcast(schedule), "source"))
    block = F.floor(F.col("n") / block_rows)
    stretch = F.element_at(F.filter("phases", lambda p: p["first"] <= block), -1)
    return numbered.withColumn("stretch", stretch).select(
        "row.*", (_slot(F.col("stretch"), block) * block_rows + F.col("n") % block_rows).cast("bigint").alias(position))


def _slot(stretch: Column, block: Column) -> Column:
    k, per_period = block - stretch["first"], F.size(stretch["slots"])
    return (stretch["slot"] + F.floor(k / per_period) * stretch["period"]
            + F.element_at(stretch["slots"], (k % per_period).cast("int") + 1))


#: Shares of the training mix; sources not named have weight 1.
CORPUS_WEIGHTS = {"src0": 4, "src1": 3, "src2": 2}


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its ``position`` in the training mix."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"), CORPUS_WEIGHTS)
