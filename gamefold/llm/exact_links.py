"""Link the sets of documents that are alike, exactly, given groups that may hold such pairs.

Within each group, sketches of a few bytes first tell apart what can't be alike; what
is left falls into smaller groups.  Only their texts are read again.  The documents of a
small group are compared with each other, those of a large one with its leader.
Those of its documents that may still be alike without the leader's help share some
of their differences from it, so they are grouped anew by those, until no group is
left.  The links found connect exactly the documents that all pairs would connect.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamefold.llm.components import components
from gamefold.llm.scratch import Scratch
from gamefold.llm.shingles import Sketches, fingerprint, text_sets
from gamefold.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANY = 50_000  # sketches that one task compares with each other
FEW = 10_000  # documents whose texts one task compares with each other, if
FEW_SHINGLES = 2_000_000  # they have no more shingles than this, and
LOOKUPS = 4_000_000_000  # documents times shingles, which bounds the time, are no more than this
SAMPLE = 15  # members of a group that show what its leader has of its own


def parts(sketches: list[bytes], sizes: np.ndarray, percent: int) -> Iterator[list[int]]:
    """Sets that are connected by being perhaps alike, for sets in order of size; those with one member are left out."""
    known, left = Sketches(sketches, sizes, percent), np.ones(len(sizes), bool)
    lows = np.searchsorted(sizes, -(-sizes * percent // 100))
    highs = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for start in range(len(sizes)):
        if left[start]:
            left[start], reached = False, [start]
            for one in reached:
                near = known.near(one, lows[one] + np.flatnonzero(left[lows[one] : highs[one]]))
                left[near] = False
                reached.extend(near.tolist())
            if len(reached) > 1:
                yield reached


def _parted(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The parts of each leader's group, whose rows come one after another by size.

    A part without the old leader is led by its member with the smallest mark.
    """

    def parts_of(leader: int, batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        members, sizes = (group.column(c).to_numpy() for c in ("member", "n_shingles"))
        for part in parts(group.column("sketch").to_pylist(), sizes, percent):
            own = members[part]
            led = leader if leader in own else own.min()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), led)), pa.array(own), pa.array(sizes[part])], names=["leader", "member", "n_shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, held, out = None, [], []
        for batch in batches:
            leaders = batch.column("leader").to_numpy()
            cuts = [0, *(np.flatnonzero(leaders[1:] != leaders[:-1]) + 1).tolist(), len(leaders)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a and leaders[a] != leader:
                    out += parts_of(leader, held) if held else []
                    leader, held = int(leaders[a]), []
                held.append(batch.slice(a, b - a))
            if out:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
                out = []
        if held:
            yield from parts_of(leader, held)

    return run


def _compare(size: int, percent: int):
    """Whether each member is alike its leader, and the differences it may share with others."""

    def differences(leader: int, a: np.ndarray, b: np.ndarray, where: np.ndarray, hit: np.ndarray, linked: bool, usual: np.ndarray) -> tuple[np.ndarray, int, int]:
        left = np.ones(len(a), bool)
        left[where[hit]] = False
        apart = np.concatenate([b[~hit], a[left]])
        own = len(apart)
        if len(usual):  # any order serves that all members have in common; rare differences first make small groups
            late = usual[np.minimum(np.searchsorted(usual, apart), len(usual) - 1)] == apart
            apart, own = np.concatenate([apart[~late], apart[late]]), own - int(late.sum())
        most = len(b) * (100 - percent) // percent
        if linked:
            least = (len(apart) * (100 + percent) + (len(a) - len(b)) * (100 - percent)) // (2 * (100 + percent))
            n = early = len(apart) - least
        else:
            n, early = most + 1, most // 2 + 1
        return mix(apart[:n] + mix(np.array([leader], np.int64).view(np.uint64))).view(np.int64), min(early, len(apart)), own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders, members = (batch.column(c).to_numpy() for c in ("leader", "member"))
            usual = batch.column("usual")
            known: dict[int, np.ndarray] = {}
            rows = np.flatnonzero(np.append(True, leaders[1:] != leaders[:-1])) if len(leaders) else np.empty(0, int)
            for k, shingles in text_sets(batch.column("leader_text").take(pa.array(rows)), size):
                if fingerprint(shingles) == leaders[rows[k]]:
                    known[int(leaders[rows[k]])] = shingles
            out: list[tuple] = []
            for k, b in text_sets(batch.column("member_text"), size):
                a = known.get(int(leaders[k]))
                if a is None or fingerprint(b) != members[k]:
                    continue  # another text under the same id
                where = np.minimum(np.searchsorted(a, b), len(a) - 1)
                hit = a[where] == b
                both = int(hit.sum())
                linked = 100 * both >= percent * (len(a) + len(b) - both)
                rest = np.frombuffer(usual[k].as_buffer(), np.uint64) if usual[k].is_valid else a[:0]
                keys, early, own = differences(int(leaders[k]), a, b, where, hit, linked, rest)
                out.append((int(leaders[k]), int(members[k]), linked, keys, early, own))
            columns = list(zip(*out)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["leader", "member", "linked", "groups", "early", "own"])

    return run


def alike(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """The first set of each part that links connect, with each other set of that part.

    Whoever is reached is compared with those still left, so near copies are soon done.
    """
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    values, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    wanted, left, held, links = np.zeros(len(values), bool), np.arange(len(sets)), shingles, []
    while len(left):
        start = int(left[0])
        reached = [start]
        for one in reached:
            own = shingles[ends[one] - sizes[one] : ends[one]]
            wanted[own] = True
            both = np.add.reduceat(wanted[held], np.cumsum(sizes[left]) - sizes[left], dtype=np.int32)
            wanted[own] = False
            linked = 100 * both.astype(np.int64) >= percent * (sizes[left] + sizes[one] - both)
            if linked.any():
                others = [x for x in left[linked].tolist() if x != start]
                reached.extend(others)
                links.extend((start, other) for other in others)
                held, left = held[np.repeat(~linked, sizes[left])], left[~linked]
                if not len(left):
                    break
    return links


def _compare_all(size: int, percent: int):
    """Links within each leader's documents, whose rows come one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, names, sets = None, [], []
        for batch in batches:
            found, leaders, members = [], batch.column("leader").to_pylist(), batch.column("member").to_pylist()
            for k, shingles in text_sets(batch.column("text"), size):
                if leaders[k] != leader:
                    found += [(names[a], names[b]) for a, b in alike(sets, percent)] if len(sets) > 1 else []
                    leader, names, sets = leaders[k], [], []
                if fingerprint(shingles) == members[k]:  # else another text under the same id
                    names.append(members[k])
                    sets.append(shingles)
            yield linked(found)
        if len(sets) > 1:
            yield linked([(names[a], names[b]) for a, b in alike(sets, percent)])

    def linked(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["leader", "member"])

    return run


def _usual(size: int):
    """What sets each leader apart from most of some members, one row per leader.

    Reads the rows of a leader one after another.
    """

    def summary(leader: int, own: np.ndarray, others: list[np.ndarray]) -> tuple[int, bytes]:
        values, counts = np.unique(np.concatenate([own, *others]), return_counts=True)
        has = np.isin(values, own, assume_unique=True)
        return leader, values[(counts - has > len(others) / 2) != has].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own, others = None, np.empty(0, np.uint64), []
        for batch in batches:
            out, leaders, members = [], batch.column("leader").to_pylist(), batch.column("member").to_pylist()
            for k, shingles in text_sets(batch.column("text"), size):
                if leaders[k] != leader:
                    if others:
                        out.append(summary(leader, own, others))
                    leader, own, others = leaders[k], own[:0], []
                if members[k] == leader:
                    own = shingles
                else:
                    others.append(shingles)
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary())], names=["led", "usual"])
        if others:
            yield pa.RecordBatch.from_arrays([pa.array([leader], pa.int64()), pa.array([summary(leader, own, others)[1]], pa.binary())], names=["led", "usual"])

    return run


def _usual_differences(pairs: DataFrame, source: DataFrame, size: int) -> DataFrame:
    """``usual`` differences of each leader of larger groups, from up to ``SAMPLE`` members each.

    They only decide in which order differences are looked at, never which pairs are found.
    """
    some = pairs.groupBy("leader", F.pmod(F.xxhash64("member"), F.lit(SAMPLE))).agg(F.min("member").alias("member")).select("leader", "member")
    some = some.union(pairs.select("leader", F.col("leader").alias("member")).distinct())
    texts = some.join(source, F.col("member") == F.col("mark")).select("leader", "member", "text")
    return texts.repartition("leader").sortWithinPartitions("leader").mapInArrow(_usual(size), "led bigint, usual binary")


def _led(groups: DataFrame) -> DataFrame:
    """Pairs of each group's leader and its other members.

    A group needs a document that isn't linked with the last leader (``open``), and one
    that has the group's difference among its first ones (``early``).  Its new leader is the
    one with the fewest differences of its ``own``, which is likely to be alike to most.
    """
    leaders = groups.groupBy("group").agg(
        F.min(F.struct("own", "member"))["member"].alias("leader"), F.max("open").alias("any_open"), F.max("early").alias("any_early"), F.count(F.lit(1)).alias("n")
    )
    leaders = leaders.where("n > 1 and any_open and any_early").select(F.col("group").alias("of"), "leader")
    return groups.join(leaders, F.col("group") == F.col("of")).where("member <> leader").select("leader", "member").distinct()


def _sources(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """One text for each set that ``pairs`` names."""
    named = pairs.select(F.col("leader").alias("named")).union(pairs.select("member")).distinct()
    chosen = sets.groupBy("mark").agg(F.min("doc_id").alias("of"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    chosen = chosen.join(named, F.col("mark") == F.col("named")).drop("named")
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("of")).select("mark", "n_shingles", "sketch", "text")


def link_alike(scratch: Scratch, docs: DataFrame, sets: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of all sets that links of ``percent`` or more connect, but for the roots.

    ``sets`` has the ``mark`` (fingerprint), ``n_shingles`` and ``sketch`` of each ``doc_id``;
    ``groups`` has pairs of marks, ``leader`` and ``member``.  Two sets that are alike must
    have a leader in common, or one lead the other.
    """
    source, links = scratch.keep_by(_sources(docs, sets, groups), "mark"), []
    sketches = source.select(F.col("mark").alias("of"), "n_shingles", "sketch")
    texts = source.select(F.col("mark").alias("of"), "text")
    while groups.limit(1).count():
        held = groups.groupBy("leader").count().select(F.col("leader").alias("by"), (F.col("count") < MANY).alias("held"))
        held = scratch.keep(held)
        placed = groups.join(held, F.col("leader") == F.col("by")).select("leader", "member", "held")
        whole = placed.where("held").select("leader", "member").union(held.where("held").select("by", F.col("by").alias("member")))
        sketched = whole.join(sketches, F.col("member") == F.col("of")).select("leader", "member", "n_shingles", "sketch")
        sketched = sketched.repartition("leader").sortWithinPartitions("leader", "n_shingles")
        near = scratch.keep(sketched.mapInArrow(_parted(percent), "leader bigint, member bigint, n_shingles bigint").distinct())

        weights = near.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"))
        is_few = (F.col("n") <= FEW) & (F.col("weight") <= FEW_SHINGLES) & (F.col("n") * F.col("weight") <= LOOKUPS)
        few = scratch.keep(weights.select(F.col("leader").alias("by"), is_few.alias("few")))
        sized = near.join(few, F.col("leader") == F.col("by"))
        small = sized.where("few").join(texts, F.col("member") == F.col("of")).select("leader", "member", "text")
        links.append(scratch.keep(small.repartition("leader").sortWithinPartitions("leader", "member").mapInArrow(_compare_all(size, percent), "leader bigint, member bigint")))

        large = scratch.keep(sized.where("not few and leader <> member").select("leader", "member").union(placed.where("not held").select("leader", "member")))
        if not large.limit(1).count():
            break
        leaders = large.select("leader").distinct().join(texts, F.col("leader") == F.col("of")).select(F.col("leader").alias("l"), F.col("text").alias("leader_text"))
        leaders = scratch.keep(leaders.join(_usual_differences(large, source, size), F.col("l") == F.col("led"), "left"))
        both = large.join(texts.withColumnRenamed("text", "member_text"), F.col("member") == F.col("of")).join(leaders, F.col("leader") == F.col("l"))
        compared = scratch.keep(
            both.select("leader", "member", "usual", "leader_text", "member_text").mapInArrow(
                _compare(size, percent), "leader bigint, member bigint, linked boolean, groups array<bigint>, early int, own int"
            )
        )
        links.append(compared.where("linked").select("leader", "member"))
        following = compared.select(F.posexplode("groups").alias("at", "group"), "member", (~F.col("linked")).alias("open"), F.col("early").alias("n_early"), "own")
        groups = scratch.keep(_led(following.select("group", "member", "open", (F.col("at") < F.col("n_early")).alias("early"), "own")))
    scratch.drop(source)
    if not links:
        return docs.sparkSession.createDataFrame([], "node bigint, root bigint")
    joined = links[0]
    for more in links[1:]:
        joined = joined.union(more)
    return components(scratch, joined)


def smallest_connected(scratch: Scratch, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach, of all rows of ``sets``."""
    rooted = scratch.keep(sets.join(roots, F.col("mark") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("root", "mark").alias("root")))
    smallest = scratch.keep(rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest")).withColumnRenamed("root", "of"))
    return rooted.join(smallest, F.col("root") == F.col("of"), "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
