"""Cut a corpus into shards of nearly equal bytes, keeping equal texts together.

Groups of equal texts stand in the order of their text's digest and are never
split. A shard is a contiguous run of groups, so a row's shard follows from its
own digest: no join, whatever the size of a group.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basket_engine.session import ensure_checkpoint_dir

FIRST_DIGITS = 3   # 4,096 digest ranges measured first
MORE_DIGITS = 2    # each undecided range is then cut into 256
SALTS = 256
END = "~"          # sorts after every hexadecimal digit


def _reach(ends: list[int], whole: list[bool], target: int, hopeful: bool) -> int:
    """The last group end at or before ``target``.

    Inside a range that may hold further group ends, ``hopeful`` assumes one
    exactly at the target, and otherwise none.
    """
    i = bisect_right(ends, target)
    known = ends[i - 1] if i else 0
    return target if hopeful and i < len(ends) and not whole[i] else known


def _fits(ends: list[int], whole: list[bool], n_shards: int, capacity: int,
          hopeful: bool) -> list[int] | None:
    """Greedy cuts under a capacity, or None if ``n_shards`` shards don't hold everything."""
    at, cuts = 0, []
    for _ in range(n_shards):
        at = _reach(ends, whole, at + capacity, hopeful)
        cuts.append(at)
    return cuts if at >= ends[-1] else None


def _smallest(ends: list[int], whole: list[bool], n_shards: int, hopeful: bool) -> int:
    """Binary search for the smallest capacity under which the greedy cuts fit."""
    low, high = -(-ends[-1] // n_shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fits(ends, whole, n_shards, middle, hopeful):
            high = middle
        else:
            low = middle + 1
    return low


def _measure(rows: DataFrame, digits: int, within: list[str] | None) -> dict[str, tuple[int, bool]]:
    """Bytes of every digest range of so many digits, and whether it is one group."""
    if within is not None:
        rows = rows.filter(F.substring("digest", 1, len(within[0])).isin(within))
    ranges = rows.groupBy(F.substring("digest", 1, digits).alias("range")).agg(
        F.sum("size").alias("size"), F.min("digest").alias("first"), F.max("digest").alias("last"))
    return {r["range"]: (r["size"], r["first"] == r["last"]) for r in ranges.collect()}


def shard_boundaries(rows: DataFrame, n_shards: int) -> list[str]:
    """Digests at which shards 1, 2, ... begin, for the smallest possible largest shard.

    ``rows`` has ``digest`` (hexadecimal) and ``size``. Sums over digest ranges
    bound the smallest feasible capacity from both sides; only ranges in which
    a cut may fall are measured more finely, until both bounds agree. The
    driver holds a few thousand sums, whatever the number of rows. Within that
    capacity, each cut goes where it leaves the shards as even as the groups
    allow. A shard that gets no group begins at ``~``, after every digest.
    """
    ranges = _measure(rows, FIRST_DIGITS, None)
    if not ranges:
        return [END] * (n_shards - 1)
    while True:
        names = sorted(ranges)
        ends, total = [], 0
        for name in names:
            total += ranges[name][0]
            ends.append(total)
        whole = [ranges[name][1] for name in names]
        low = _smallest(ends, whole, n_shards, hopeful=True)
        high = _smallest(ends, whole, n_shards, hopeful=False)
        if low == high:
            break
        # The cut after shard k lies between these two places for every capacity in doubt.
        first, last, undecided = 0, 0, set()
        for _ in range(n_shards):
            first = _reach(ends, whole, first + low, hopeful=False)
            last = _reach(ends, whole, min(last + high, total), hopeful=True)
            i = bisect_right(ends, first)
            while i < len(ends) and (ends[i - 1] if i else 0) <= last:
                if not whole[i]:
                    undecided.add(names[i])
                i += 1
        shortest = min(len(name) for name in undecided)
        undecided = sorted(name for name in undecided if len(name) == shortest)
        finer = _measure(rows, shortest + MORE_DIGITS, undecided)
        for name in undecided:
            del ranges[name]
        ranges |= finer

    furthest = _fits(ends, whole, n_shards, high, hopeful=False)
    nearest, at = [total] * n_shards, total  # cut k may not lie before nearest[k]
    starts = [0, *ends[:-1]]
    for k in range(n_shards - 2, -1, -1):
        i = bisect_right(starts, at - high - 1)
        at = starts[i] if i < len(starts) else total
        nearest[k] = at
    cuts, at = [], 0
    for k in range(n_shards - 1):
        ideal = at + (total - at) / (n_shards - k)
        i = bisect_right(ends, ideal)
        options = [ends[j] for j in (i - 1, i) if 0 <= j < len(ends)] + [nearest[k], furthest[k]]
        options = [x for x in options
                   if max(at, nearest[k]) <= x <= min(at + high, furthest[k])]
        at = min(options, key=lambda x: (abs(x - ideal), x))
        cuts.append(at)
    begins = dict(zip(starts, names))
    return [begins.get(cut, END) for cut in cuts]


def _shard(digest: Column, boundaries: list[str]) -> Column:
    shard = F.lit(0)
    for boundary in boundaries:
        shard = shard + (digest >= boundary).cast("int")
    return shard


def assign_shards(docs: DataFrame, n_shards: int, text: str = "text",
                  row_key: str = "doc_id", bytes_per_row: int = 8) -> DataFrame:
    """Give every row its ``size``, ``shard`` (from 0) and ``slot``; the text is dropped.

    ``size`` is the UTF-8 length of the text plus ``bytes_per_row``. Equal texts
    share a shard, null ones with empty ones. ``slot`` numbers the rows of a
    shard from 0 without gaps; repeated rows and rows without a key get slots
    of their own. An empty table gives an empty result. Other columns pass
    through; existing ones named ``size``, ``shard`` or ``slot`` are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "size", "shard", "slot")]
    rows = docs.select(*kept, (F.octet_length(value) + bytes_per_row).cast("long").alias("size"),
                       F.sha2(value, 256).alias("digest")).checkpoint()
    boundaries = shard_boundaries(rows, n_shards)
    rows = (rows.withColumn("shard", _shard(F.col("digest"), boundaries)).drop("digest")
            .withColumn("_salt", F.pmod(F.xxhash64(F.col(f"`{row_key}`")), F.lit(SALTS)).cast("int")))
    return _with_slots(rows, row_key)


def _with_slots(rows: DataFrame, row_key: str) -> DataFrame:
    """Number the rows of each shard: within salts, after the sizes of earlier salts."""
    before = Window.partitionBy("shard").orderBy("_salt").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "_salt").count()
               .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
               .drop("count"))  # at most shards x salts rows
    within = Window.partitionBy("shard", "_salt").orderBy(F.col(f"`{row_key}`"))
    return (rows.withColumn("_place", F.row_number().over(within))
            .join(F.broadcast(offsets), ["shard", "_salt"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .drop("_salt", "_before", "_place"))
