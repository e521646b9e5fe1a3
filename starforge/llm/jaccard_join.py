"""Exact join of documents whose word shingles have a high Jaccard similarity.

Two similar sets have several shingles in common among the first few of both, in any one
order. So each set first sends some of its shingles, and goes on only if enough of them
stand in others.

Sets of similar size share one partition of all shingles into segments. Similar sets
differ in few shingles, so some segment of theirs is equal or differs by one. Each set
sends a signature for its segments' contents, for some segments also with each shingle
deleted in turn. Sets with a common signature are candidates, and are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starforge.llm.components import connected_components
from starforge.llm.storage import stored
from starforge.llm.text import split_words, text_slices

#: Bits of a shingle's number.
SHINGLE_BITS = 48
#: Segments with fewer shingles are common to many sets, those of a shared line for instance. Sets should be able to spare them,
FEWEST = 2
#: and leave out even longer ones, up to this length, where they can.
LONGEST_LEAST = 6
#: Weight of a set that has too few telling segments against a signature more.
WEAK_COST = 2000.0
#: Sets for each owner of a range of signatures; they send some hundred each.
OWNER_SETS = 4_000
#: Documents for each owner of a range of shingles.
OWNER_DOCS = 16_000
#: Most bits of the filter that tells which sets go on. With very many sets it lets others pass, too, which costs only time.
FILTER_BITS = 1 << 27
#: Candidate links that a task gathers before it passes them on.
LINKS_HELD = 1 << 20
#: Candidate groups with more sets are compared in blocks of this size.
GROUP_SETS = 2_000
#: Into so many parts the copies of a text are dealt when they learn their component.
COPY_PARTS = 16
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * ODD[0]
    x = (x ^ x >> np.uint64(29)) * ODD[1]
    return x ^ x >> np.uint64(32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of all texts, sorted within each, and where each text's begin.

    A text of fewer words than a shingle has one made of all of them.
    """
    words = split_words(texts)
    hashed = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts, rows = words.counts, words.rows()
    place = np.arange(len(rows)) - words.starts[rows]
    padded = np.append(hashed, np.zeros(size, np.uint64))
    numbers = np.zeros(len(rows), np.uint64)
    odd = _mixed(np.arange(size, dtype=np.uint64) + ODD[1]) | np.uint64(1)
    for i in range(size):
        inside = place + i < counts[rows]
        numbers += np.where(inside, _mixed(padded[i:i + len(rows)] + odd[i]), np.uint64(i)) * odd[i]
    whole = (place == 0) | (place + size <= counts[rows])
    numbers = _mixed(numbers[whole]) >> np.uint64(64 - SHINGLE_BITS)
    keys = np.unique(rows[whole].astype(np.uint64) << np.uint64(SHINGLE_BITS) | numbers)
    starts = np.searchsorted(keys >> np.uint64(SHINGLE_BITS), np.arange(len(counts) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), starts


def _poisson(mean: float, most: int) -> float:
    """Chance of at most ``most`` events."""
    chance = total = math.exp(-mean)
    for i in range(1, most + 1):
        chance *= mean / i
        total += chance
    return min(total, 1.0)


@cache
def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each band of set sizes: its smallest size, segments, those with deletions, and spare errors.

    A set and a larger similar one lie in one band or in neighbouring ones. Segments
    withstand one error each, those with deletions two. Their number is chosen so that
    together they withstand all errors that similar sets of the band can have and some
    spare ones, at the lowest cost in signatures and in sets with too few telling segments.
    """
    lows, segments, deletions, spares = [], [], [], []
    low = 1
    while not lows or lows[-1] <= largest:
        high = low * 100 // percent
        errors = (100 - percent) * 2 * high // (100 + percent)
        least, options = max(1, low * percent // 100), []
        for spare in range(0, 1 + (errors > 0) * (6 + errors // 3)):
            needed = errors + 1 + spare
            for deleted in {0, 1, 2, 3, needed // 4, needed // 3, needed // 2}:
                count = needed - deleted
                if deleted <= needed // 2:
                    mean = least / count
                    few = count * math.exp(-mean) * sum(mean ** i / math.factorial(i) for i in range(FEWEST)) * (count > 1)
                    beyond = 1 - _poisson(few, spare)
                    options.append((count + deleted * high / count + WEAK_COST * count * beyond, count, deleted, spare))
        _, count, deleted, spare = min(options)
        lows.append(low)
        segments.append(count)
        deletions.append(deleted)
        spares.append(spare)
        low = high + 1
    return tuple(np.array(x, np.int64) for x in (lows, segments, deletions, spares))


def signatures(shingles: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets and the number of the set that each is from."""
    sizes = np.diff(starts)
    lows, segments, deletions, spares = size_bands(1 << int(max(sizes.max(initial=1), 1)).bit_length(), percent)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    band_of = np.searchsorted(lows, sizes, "right") - 1
    mixed, found, sets = _mixed(shingles + ODD[2]), [], []
    for step in (0, 1):  # as the larger set of a pair, and as the smaller one of the next band
        band = np.where(sizes > 0, band_of + step, 0)
        count = np.where(sizes > 0, segments[band], 0)
        first = np.cumsum(count) - count
        number = ((mixed >> np.uint64(40)).astype(np.int64) * count[owner]) >> 24
        at = first[owner] + number
        total, half = int(count.sum()), np.uint64(32)
        low = np.bincount(at, (mixed & np.uint64(0xFFFFFFFF)).astype(float), minlength=total).astype(np.uint64)
        high = np.bincount(at, (mixed >> half).astype(float), minlength=total).astype(np.uint64)
        content, filled = low + (high << half), np.bincount(at, minlength=total)
        of = np.repeat(np.arange(len(sizes)), count)
        nth = np.arange(total) - first[of]
        salt = _mixed((band[of].astype(np.uint64) << half) + nth.astype(np.uint64))
        double = nth < deletions[band[of]]
        # short segments stand in many sets; leave out those shorter than the set can spare
        least = np.zeros(len(sizes), np.int64)
        for length in range(1, LONGEST_LEAST + 1):
            lost = np.bincount(of, np.where(filled < length, 1 + double, (filled == length) & double), minlength=len(sizes))
            least[lost <= spares[band]] = length
        send = filled >= least[of]
        found.append(_mixed(content[send] ^ salt[send]))
        sets.append(of[send])
        less = double[at] & (filled[at] > least[owner])
        found.append(_mixed((content[at[less]] - mixed[less]) ^ salt[at[less]]))
        sets.append(owner[less])
    return np.concatenate(found), np.concatenate(sets)


def _set_numbers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_mixed(shingles + ODD[3]), dtype=np.uint64)))
    return _mixed(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def _linked(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with its smallest node, and the other nodes linked with that one."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    heads = np.repeat(nodes[begins], np.diff(np.append(begins, len(keys))))
    links = np.stack([nodes, heads])[:, nodes != heads]
    return keys[begins], nodes[begins], np.unique(links, axis=1) if links.size else links


def common_shingles(shingles: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Some shingles of each set as 48-bit keys, the set that each is from, and how many of a set's must stand in others.

    A set that has fewer is similar to none. A similar set lacks at most ``missing`` of a set's shingles.
    So among the first ``missing + k`` of both, in one order of all shingles, are the first ``k`` common ones.
    """
    sizes = np.diff(starts)
    missing = lambda n: n + (-percent * n) // 100
    shared = lambda n: np.minimum(1 + missing(n) // 2, n - missing(n))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = _mixed(shingles + ODD[0])
    place = np.arange(len(owner)) - np.repeat(starts[:-1], sizes)
    first = np.lexsort((mixed, owner))[place < (missing(sizes) + shared(sizes))[owner]]
    return _mixed(mixed[first]) >> np.uint64(16), owner[first], shared(sizes - missing(sizes))


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their bytes in an order that compresses well if they ascend or are small."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _parcels(owner: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each owner in an ascending array, and where its values stand."""
    filled, edges = np.unique(owner, return_index=True)
    return zip(filled.tolist(), map(slice, edges.tolist(), [*edges[1:].tolist(), len(owner)]))


def _gathered(batches: Iterator[pa.RecordBatch], kept: list[str], work: Callable[[list[dict]], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns ``kept`` of rows that are no parcels, and the result of ``work`` for all parcels of each owner."""
    owner, held = None, []
    for batch in batches:
        packed = batch["keys"].is_valid()
        yield batch.filter(pc.invert(packed)).select(kept)
        for parcel in batch.filter(packed).to_pylist():
            if parcel["owner"] != owner and held:
                yield work(held)
                held = []
            owner = parcel["owner"]
            held.append(parcel)
    if held:
        yield work(held)


def _owners(df: DataFrame, rows: int) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // rows)


def _described(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Number of shingles and a number for the whole set (``node``) of every row, and the nodes that may have similar ones.

    Shingles meet at the owner of their range of values, which counts for each set those that other sets sent, too.
    Those for one owner travel together.
    """
    owners = _owners(docs, OWNER_DOCS)
    kind = docs.schema["row_id"].dataType
    known = {"row_id": to_arrow_type(kind), **dict.fromkeys(["n_shingles", "node", "place", "needed", "shared"], pa.int64())}
    kinds = {**known, "owner": pa.int32(), "keys": pa.binary(), "sets": pa.binary()}

    def batch_of(size: int, kinds: dict, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(size, k)) for n, k in kinds.items()], names=list(kinds))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "body"):
            shingles, starts = shingle_sets(batch["body"], words)
            nodes, sizes = _set_numbers(shingles, starts), np.diff(starts)
            keys, sets, needed = common_shingles(shingles, starts, percent)
            yield batch_of(len(nodes), kinds, row_id=batch["row_id"], n_shingles=pa.array(sizes), node=pa.array(nodes, mask=sizes == 0),
                           place=pa.array(place + np.arange(len(nodes))), needed=pa.array(needed),
                           owner=pa.array(np.arange(len(nodes), dtype=np.int32) % owners))
            once = np.zeros(len(nodes), bool)  # of equal sets one sends its shingles
            once[np.unique(nodes, return_index=True)[1]] = True
            keys, sets = keys[once[sets]], sets[once[sets]].astype(np.uint32)
            order = np.argsort(keys)
            keys, sets = keys[order], sets[order]
            parcels = list(_parcels((keys >> np.uint64(16)) * np.uint64(owners) >> np.uint64(32)))
            yield batch_of(len(parcels), kinds, owner=pa.array([o for o, _ in parcels], pa.int32()),
                           place=pa.array(np.full(len(parcels), place)), keys=pa.array([_packed(keys[at]) for _, at in parcels], pa.binary()),
                           sets=pa.array([_packed(sets[at]) for _, at in parcels], pa.binary()))
            place += len(nodes)

    def count(parcels: list[dict]) -> pa.RecordBatch:
        keys = np.concatenate([_unpacked(p["keys"], np.uint64) for p in parcels])
        places = np.concatenate([p["place"] + _unpacked(p["sets"], np.uint32).astype(np.int64) for p in parcels])
        order = np.argsort(keys)
        again = np.diff(keys[order]) == 0
        found, shared = np.unique(places[order][np.append(again, False) | np.append(False, again)], return_counts=True)
        return batch_of(len(found), known, place=pa.array(found), shared=pa.array(shared))

    columns = f"row_id {kind.simpleString()}, n_shingles long, node long, place long, needed long, shared long"
    sent = docs.mapInArrow(send, f"{columns}, owner int, keys binary, sets binary")
    met = stored(sent.repartition(owners, "owner").sortWithinPartitions("owner").mapInArrow(
        lambda batches: _gathered(batches, list(known), count), columns), "jaccard-join")
    enough = met.groupBy("place").agg(F.max("node").alias("node"), F.max("needed").alias("needed"), F.sum("shared").alias("shared"))
    return (met.where("n_shingles is not null").select("row_id", "n_shingles", "node"),
            stored(enough.where("node is not null and shared >= needed").select("node"), "jaccard-join"))


def _filter_of(nodes: DataFrame) -> np.ndarray:
    """A bit array of bounded size in which the last bits of each node number name a set bit."""
    size = min(FILTER_BITS, max(1 << 16, 1 << (8 * nodes.count()).bit_length()))
    bit = F.col("node").bitwiseAND(F.lit(size - 1))
    filled = nodes.groupBy(F.shiftright(bit, 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(node & 31 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size >> 5, np.uint32)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().astype(np.uint32)
    return bits


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingles of all sets in ``nodes``, each set once; maybe of some others, too."""
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(nodes))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.int64(32 * len(bits.value) - 1)
        for batch in text_slices(batches, "body"):
            shingles, starts = shingle_sets(batch["body"], words)
            numbers, first = np.unique(_set_numbers(shingles, starts), return_index=True)
            passing = (bits.value[(numbers & last) >> 5] >> (numbers & 31).astype(np.uint32) & 1 > 0) & (np.diff(starts)[first] > 0)
            parts = [_packed(shingles[starts[i]:starts[i + 1]]) for i in first[passing]]
            yield pa.RecordBatch.from_arrays([pa.array(numbers[passing]), pa.array(parts, pa.binary())], names=["node", "shingles"])

    named = docs.where("row_id is not null").select("body")
    return stored(named.mapInArrow(collect, "node long, shingles binary").dropDuplicates(["node"]), "jaccard-join")


def _each_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (``a``, ``b``) of a task without repetition, as far as they can be held at once."""
    names, held, size = ["a", "b"], [], 0
    for batch in batches:
        held.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        size += batch.num_rows
        if size > LINKS_HELD:
            held = [np.unique(np.concatenate(held, axis=1), axis=1)]
            size = held[0].shape[1]
            if size > LINKS_HELD // 2:
                yield pa.RecordBatch.from_arrays([pa.array(held[0][0]), pa.array(held[0][1])], names=names)
                held, size = [], 0
    if size:
        links = np.unique(np.concatenate(held, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=names)


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between sets with a common signature.

    Signatures meet at the owner of their range of values, which links all sets with one to the smallest of them.
    They are never stored. Within a task equal ones are linked at once and sent only once, so a signature common to
    many sets does not pile up. Those for one owner travel together. Similar sets meet at many owners; a task, which
    works for several of them, returns each link once.
    """
    owners, tasks = _owners(sets, OWNER_SETS), int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["a", "b", "owner", "keys", "nodes", "places"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "shingles"):
            parts = [_unpacked(s, np.uint64) for s in batch["shingles"].to_pylist()]
            starts = np.concatenate(([0], np.cumsum([len(part) for part in parts])))
            keys, of = signatures(np.concatenate(parts), starts, percent)
            keys, nodes, links = _linked(keys, batch["node"].to_numpy()[of])
            size = links.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1]), pa.array(np.arange(size, dtype=np.int32) % owners),
                                              *[pa.nulls(size, pa.binary())] * 3], names=names)
            parcels = list(_parcels((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)))
            known = [np.unique(nodes[at], return_inverse=True) for _, at in parcels]
            packed = ([_packed(keys[at]) for _, at in parcels], [k.tobytes() for k, _ in known], [_packed(p.astype(np.uint32)) for _, p in known])
            yield pa.RecordBatch.from_arrays([*[pa.nulls(len(parcels), pa.int64())] * 2, pa.array([o for o, _ in parcels], pa.int32()),
                                              *(pa.array(part, pa.binary()) for part in packed)], names=names)

    def link(parcels: list[dict]) -> pa.RecordBatch:
        keys = np.concatenate([_unpacked(p["keys"], np.uint64) for p in parcels])
        nodes = np.concatenate([np.frombuffer(p["nodes"], np.int64)[_unpacked(p["places"], np.uint32)] for p in parcels])
        found = _linked(keys, nodes)[2]
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=names[:2])

    sent = sets.mapInArrow(send, "a long, b long, owner int, keys binary, nodes binary, places binary")
    return sent.repartition(tasks, "owner").sortWithinPartitions("owner").mapInArrow(
        lambda batches: _each_once(_gathered(batches, names[:2], link)), "a long, b long")


def _similar(one: np.ndarray, others: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets ``others`` are linked with the sorted set ``one``."""
    where = np.minimum(np.searchsorted(one, others), len(one) - 1)
    common = np.diff(np.concatenate(([0], np.cumsum(one[where] == others)))[starts])
    return 100 * common >= percent * (len(one) + np.diff(starts) - common)


def _meeting(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each set the places in a list of sets where those stand that may be similar to it.

    With all shingles in one order, rarest first, two similar sets have a common one among the first few of both:
    a set may miss only so many of its own. Returns the sets by shingle, and each set's runs of them: ``of``, first and last place.
    """
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((number, count[number], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = order[(place <= sizes[owner] + (-percent * sizes[owner]) // 100) & (count[number[order]] > 1)]
    by_shingle = order[np.lexsort((owner[order], number[order]))]
    numbers, holders = number[by_shingle], owner[by_shingle]
    own = np.lexsort((numbers, holders))
    return holders, holders[own], np.searchsorted(numbers, numbers[own]), np.searchsorted(numbers, numbers[own], "right")


def group_links(nodes: np.ndarray, sets: list[np.ndarray], probing: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among ``sets``; only pairs with a probing one are compared.

    Sets already connected are not compared again, nor are those without a common rare shingle.
    """
    label, links = np.arange(len(nodes)), []
    sizes = np.array([len(s) for s in sets])
    holders, of, first, last = _meeting(sets, sizes, percent)
    begins = np.searchsorted(of, np.arange(len(sets) + 1))
    for i in np.flatnonzero(probing):
        runs = [holders[a:b] for a, b in zip(first[begins[i]:begins[i + 1]].tolist(), last[begins[i]:begins[i + 1]].tolist()) if b - a > 1]
        if not runs:
            continue
        met = np.zeros(len(sets), bool)
        met[np.concatenate(runs)] = True
        rest = np.flatnonzero(met & (label != label[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        for part in np.array_split(rest, int(sizes[rest].sum()) // 2_000_000 + 1):
            if len(part):
                starts = np.concatenate(([0], np.cumsum(sizes[part])))
                for j in part[_similar(sets[i], np.concatenate([sets[j] for j in part]), starts, percent)]:
                    links.append((int(nodes[i]), int(nodes[j])))
                    label[label == label[j]] = label[i]
    return links


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links among the sets (``node``, ``shingles``) of each candidate ``component``.

    Small groups are compared whole. In a large one all sets are first compared with its
    smallest node; then those not linked with it are compared with all, block by block.
    """
    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        parts = [_unpacked(s, np.int64) for s in table["shingles"].to_pylist()]
        links = group_links(nodes, parts, table["probing"].to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [bool(_similar(_unpacked(p, np.int64), _unpacked(s, np.int64), np.array([0, len(s) // 8]), percent)[0])
                    for p, s in zip(batch["pivot"].to_pylist(), batch["shingles"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["component"], batch["node"], pa.array(near, pa.bool_())],
                                             names=["component", "node", "near"])

    sizes = sets.groupBy("component").agg(F.count("*").alias("size"))
    small = sets.join(sizes.where(F.col("size") <= GROUP_SETS), "component").withColumn("probing", F.lit(True))
    links = small.groupBy("component").applyInArrow(compare, "a long, b long")
    large = stored(sizes.where(F.col("size") > GROUP_SETS), "jaccard-join")
    if large.isEmpty():
        return links
    members = stored(sets.join(large, "component"), "jaccard-join")
    pivots = members.where("node = component").select("component", F.col("shingles").alias("pivot"))
    tested = stored(members.join(pivots, "component").select("component", "node", "pivot", "shingles").mapInArrow(
        test, "component long, node long, near boolean"), "jaccard-join")
    apart = tested.where("not near")
    blocks = tested.groupBy("component").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("blocks"),
                                             F.ceil(F.count_if(~F.col("near")) / GROUP_SETS).cast("int").alias("apart_blocks"))
    placed = members.join(blocks.where("apart_blocks > 0"), "component")
    mine = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    fields = ["component", "node", "shingles"]
    probing = placed.join(apart.select("node"), "node", "left_semi").withColumn("x", mine("apart_blocks")).withColumn(
        "y", every("blocks")).select(*fields, "x", "y", F.lit(True).alias("probing"))
    others = placed.withColumn("y", mine("blocks")).withColumn("x", every("apart_blocks")).select(
        *fields, "x", "y", F.lit(False).alias("probing"))
    crossed = probing.union(others).groupBy("component", "x", "y").applyInArrow(compare, "a long, b long")
    return links.union(tested.where("near").select("component", "node")).union(crossed)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4,
                      percent: int = 85) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked if their sets of shingles of ``words`` words overlap by ``percent`` % of their union.
    ``component_id`` is the smallest id that links lead to. Null and blank texts have no
    shingles and only their own id, as rows with a null id do unless linked with others.
    Repeated rows belong together; an empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    described, likely = _described(rows, words, percent)
    sets = _sets(rows, likely, words)
    groups = connected_components(_candidates(sets, percent))
    groups = stored(groups.union(groups.select("component", "component")).distinct(), "jaccard-join")
    nodes = described.where("node is not null").groupBy("node").agg(F.min("row_id").alias("first"), F.count("*").alias("copies"))
    members = stored(sets.join(groups, "node").select("component", "node", "shingles"), "jaccard-join")
    linked = connected_components(_links(members, percent).toDF("a", "b"))
    known = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("first").alias("smallest"), F.sum("copies").alias("rows"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part")
    labels = known.join(smallest.where("rows > 1"), "component").select("node", "smallest", parts)
    part = F.pmod(F.xxhash64("row_id"), F.lit(COPY_PARTS)).cast("int")
    return described.select("row_id", "n_shingles", "node", part.alias("part")).join(labels, ["node", "part"], "left").select(
        F.col("row_id").alias(id_column), "n_shingles", F.coalesce("smallest", "row_id").alias("component_id"))
