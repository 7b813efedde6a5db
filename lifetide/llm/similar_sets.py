"""Near-duplicate documents by an exact set-similarity join.

A document is the set of its word shingles. Two sets with a Jaccard similarity of at
least ``t`` differ in few elements, so if the domain of shingles is dealt into enough
groups, some group holds at most one difference. Each group is dealt into three parts;
leaving out each part in turn gives three signatures, of which similar sets share one.
The number of groups depends on the sizes, so sets meet within bands of size.

Signatures are made only for sets that can have a partner at all: a set whose elements
are mostly found nowhere else has none. Sets that share signatures form families, and
families are compared in blocks, so a large one spreads over many tasks; members that are
connected already do not meet again. Only links that connect documents leave a block,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifetide.llm.columns import unused
from lifetide.llm.components import components
from lifetide.runtime import new_run_dir
from lifetide.sources.tables import read_table

WORDS = 5
PERCENT = 80
#: One in so many shingles is counted to find the sets that may have a partner.
COUNTED = 3
#: So many counted shingles meet in one task.
PART_ELEMENTS = 500_000
PARTS = 3
BLOCK = 1000
FILTER_BITS = 1 << 26
#: Bytes of a text that are hashed at once.
PIECE = 1 << 18
M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
FACTOR = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted values, each once. Much faster than np.unique."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


#: White space is space, \t, \n, \v, \f and \r.
IN_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])
#: A number for each byte, the same for both cases of A-Z and 0 for white space alone.
BYTE_VALUES = mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)) * IN_WORD


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR to the power of each number below ``size``, and the inverses, modulo 2**64."""
    up, down = np.full(size, FACTOR, np.uint64), np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word in lower case: its bytes' values times the powers of their places."""
    b = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[b], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    found, i = [np.zeros(0, np.uint64)], 0
    while i < len(starts):  # in pieces, so that long texts take little memory
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + PIECE, "right")))
        up, down = powers(max(PIECE, int(ends[j - 1] - first)))
        at = starts[i:j] - first
        values = BYTE_VALUES[b[first : ends[j - 1]]]
        values *= up[: len(values)]
        found.append(mixed(np.add.reduceat(values, at) * down[at]))
        i = j
    return np.concatenate(found)


def shingles(text: bytes) -> np.ndarray:
    """Distinct hashes of every five neighbouring words; of all words if there are fewer."""
    h = word_hashes(text)
    if not len(h):
        return h
    n = max(1, len(h) - WORDS + 1)
    total = np.full(n, min(len(h), WORDS), np.uint64)
    for k in range(min(WORDS, len(h))):
        total *= np.uint64(FACTOR)
        total += h[k : n + k]
    return distinct(mixed(total))


def set_batches(batches: Iterator[pa.RecordBatch], everything: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, elements = [], [], []
        for text in batch.column(2).cast(pa.binary()):
            s = shingles(text.as_buffer().to_pybytes() if text.is_valid else b"")
            sizes.append(len(s))
            classes.append(xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63))
            elements.append(s if everything else s[s % np.uint64(COUNTED) == 0])
        ends = np.cumsum([0, *map(len, elements)])
        flat = np.concatenate(elements) if elements else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))],
            ["key", "id", "n", "class", "elements"],
        )


def with_sets(docs: DataFrame, everything: bool) -> DataFrame:
    """(key, id, n, class, elements) of (key, id, text): the set's size, a hash that equal
    sets share, and its elements, either all or those that are counted."""
    # Small batches, so that long texts do not pile up.
    return docs.mapInArrow(lambda batches: set_batches(batches, everything), "key long, id long, n long, class long, elements array<long>")


def holders(element: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different elements in order, and the smallest and largest class that has each."""
    order = np.argsort(element)
    element, classes = element[order], classes[order]
    starts = np.flatnonzero(np.append(True, element[1:] != element[:-1])) if len(element) else np.zeros(0, np.int64)
    if not len(starts):
        return element, classes, classes
    return element[starts], np.minimum.reduceat(classes, starts), np.maximum.reduceat(classes, starts)


def only_holders(part: pa.Table, shares: int) -> pa.Table:
    """(share, classes): the class of every element that one class alone has, dealt into ``shares``.

    An element takes one number in an array, so this grows with the elements, not with
    the number of parts that a class has elements in.
    """
    bits, classes = (np.concatenate([c.flatten().to_numpy() for c in part.column(name).chunks]) for name in ("bits", "classes"))
    _, low, high = holders(bits, classes)
    own = np.sort(low[low == high])
    share = own.view(np.uint64) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    ends = np.searchsorted(share[order], np.arange(shares + 1, dtype=np.uint64))
    return pa.table([pa.array(np.arange(shares), pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own[order]))], ["share", "classes"])


def own_elements(docs: DataFrame, parts: int) -> DataFrame:
    """(class, own) of (key, id, text): how many counted elements no other class has.

    Elements are dealt into ``parts`` and travel as arrays of 32 bits each, a third less than
    as rows. Elements that agree in part and bits pass for one, so ``own`` is never too large.
    What is found of a class in its many parts is added up in one of ``shares``.
    """
    shares = parts // 4 + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in set_batches(batches, everything=False):
            lists = batch.column(4)
            found = lists.flatten().to_numpy().view(np.uint64)
            place = (found >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | found & np.uint64(0xFFFFFFFF)
            place, low, high = holders(place, np.repeat(batch.column(3).to_numpy(), np.diff(lists.offsets.to_numpy())))
            # Two classes are enough to show that an element is shared, however many have it.
            several = low < high
            place, classes = np.concatenate([place, place[several]]), np.concatenate([low, high[several]])
            order = np.argsort(place)
            place, classes = place[order], classes[order]
            ends = pa.array(np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)), pa.int32())
            bits = place.astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts), pa.int32()), pa.ListArray.from_arrays(ends, pa.array(bits)), pa.ListArray.from_arrays(ends, pa.array(classes))],
                ["part", "bits", "classes"],
            )

    def add(share: pa.Table) -> pa.Table:
        found, own = np.unique(np.concatenate([c.flatten().to_numpy() for c in share.column("classes").chunks]), return_counts=True)
        return pa.table({"class": found, "own": own})

    dealt = docs.mapInArrow(deal, "part int, bits array<int>, classes array<long>").where("size(bits) > 0")
    owners = dealt.groupBy("part").applyInArrow(lambda part: only_holders(part, shares), "share int, classes array<long>")
    return owners.where("size(classes) > 0").groupBy("share").applyInArrow(add, "class long, own long")


def bands(n: int) -> list[int]:
    """The largest sizes of the bands in which a set of n elements may meet a partner.

    A pair belongs to the band of its larger set; tops grow by a quarter.
    """
    top, below, found = 1, 0, []
    while below * PERCENT < 100 * n:  # the smallest partner of a set above ``below`` is larger than this
        if n <= top:
            found.append(top)
        below, top = top, max(top + 1, top * 5 // 4)
    return found


def signatures(s: np.ndarray) -> np.ndarray:
    """Hashes of which any two sets that are similar enough share one.

    Sets in a band up to ``top`` differ in at most ``top * 2 * (1-t) / (1+t)`` elements. If
    more than half as many groups have elements in two or more of their parts, in
    one such group the sets agree but for one part at most, and what they agree in is not
    empty. Where chance deals a set's elements into too few groups, it is dealt again;
    its partners, dealt into too few as well or not, then share an earlier or this deal.
    """
    out = []
    for top in bands(len(s)):
        differences = 2 * top * (100 - PERCENT) // (100 + PERCENT)
        groups = differences // 2 * 6 // 5 + 2 if differences else 1
        deal = 0
        while True:
            salt = np.uint64(top * 1000 + deal)
            h = mixed(s + salt)
            cell = ((h >> np.uint64(32)) % np.uint64(groups)).astype(np.int64) * PARTS + (h % np.uint64(PARTS)).astype(np.int64)
            sums = np.zeros(groups * PARTS, np.uint64)
            np.add.at(sums, cell, mixed(h))
            held = np.bincount(cell, minlength=groups * PARTS).reshape(-1, PARTS) > 0
            sums = sums.reshape(-1, PARTS)
            if not differences:
                out.append(mixed(sums.sum(1) + salt))
                break
            names = np.arange(groups, dtype=np.uint64) * np.uint64(PARTS) + salt * np.uint64(1 << 32)
            enough = np.flatnonzero(np.cumsum(held.sum(1) > 1) > differences // 2)
            used = enough[0] + 1 if len(enough) else groups  # of two sets the one that needs fewer groups decides
            for left_out in range(PARTS):
                some = (held.sum(1) > held[:, left_out])[:used]
                out.append(mixed(mixed(sums.sum(1) - sums[:, left_out]) + names + np.uint64(left_out))[:used][some])
            if len(enough):
                break
            deal += 1
    return distinct(np.concatenate(out))


def signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for c, s in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = signatures(s.values.to_numpy().view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), c))], ["signature", "class"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first set that it is connected with by links among these."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner, element = owner[shared[element]], column[element[shared[element]]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 2**24
    for start in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(element, (start, start + 2048))
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[a:b], element[a:b] - start] = 1
        common += part @ part.T
    np.fill_diagonal(common, n)
    link = 100 * common.astype(np.int64) >= PERCENT * (n[:, None] + n[None] - common.astype(np.int64))
    first = np.arange(len(sets))
    while True:
        lower = np.where(link, first, len(sets)).min(1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def block_links(table: pa.Table) -> pa.Table:
    classes = table.column("class").to_numpy()
    order = np.argsort(classes)
    column = table.column("elements").combine_chunks()
    first = linked([column[int(i)].values.to_numpy() for i in order])
    a, b = classes[order], classes[order][first]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def likely(key: str, keys: DataFrame) -> Column:
    """Whether the column ``key`` may be among the keys: true for all that are and few others, so
    that fewer texts move for the exact join. The filter has FILTER_BITS bits at most, however
    many keys there are."""
    bits = min(FILTER_BITS, 64 * (1 + keys.count() // 4))
    words = keys.select(F.pmod("key", F.lit(bits)).alias("bit")).selectExpr("cast(bit div 64 as int) word", "shiftleft(1L, cast(bit % 64 as int)) bits")
    held = np.zeros(bits // 64, np.int64)
    for word, found in words.groupBy("word").agg(F.bit_or("bits")).collect():
        held[word] = found

    @F.arrow_udf("boolean")
    def maybe(at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        return pa.array((held[at >> 6] >> (at & 63)) & 1 == 1)

    return maybe(F.pmod(key, F.lit(bits)))


def family_links(families: DataFrame, sets: DataFrame, path: str) -> DataFrame:
    """Links (a, b) that connect what is similar within each family; ``path`` is a new folder for tables between.

    The members of a large family first meet in blocks, each with the family's first
    member added. Those that links connect with it are one component already and need not
    meet each other again; every other member still meets the whole family.
    """
    spark = sets.sparkSession
    compared = lambda members: members.join(sets, "class").groupBy("component", "i", "j").applyInArrow(block_links, "a long, b long")
    block = lambda count: F.expr(f"cast(pmod(xxhash64(class, 1), {count}) as int)")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    large = families.join(blocks, "component")
    with_first = large.where("class <> component").select("class", "component", block("blocks").alias("i")).unionByName(
        blocks.select(F.col("component").alias("class"), "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"))
    )
    # Written first, as a short list of members can go to the sets, which then need not move.
    with_first.withColumn("j", F.col("i")).write.parquet(f"{path}/members")
    compared(spark.read.parquet(f"{path}/members")).write.parquet(f"{path}/early")
    early = spark.read.parquet(f"{path}/early")

    done = early.select(F.col("a").alias("class"), F.col("b").alias("component")).distinct().withColumn("done", F.lit(True))
    members = families.join(done, ["class", "component"], "left").withColumn("done", F.expr("done is not null or class = component"))
    # The blocks of members to compare come first, then those of the members that are done.
    counts = members.groupBy("component").agg(
        F.ceil(F.count_if(~F.col("done")) / BLOCK).cast("int").alias("open"), F.ceil(F.count_if("done") / BLOCK).cast("int").alias("closed"),
    ).where("open > 0")
    others = "if(done, sequence(0, open - 1), filter(sequence(0, open + closed - 1), x -> x <> own))"
    late = (
        members.join(counts, "component").withColumn("own", F.when(F.col("done"), F.col("open") + block("closed")).otherwise(block("open")))
        .withColumn("other", F.explode(F.expr(others)))
        .select("class", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return early.unionByName(compared(late))


def class_firsts(counted: DataFrame) -> DataFrame:
    """The smallest id of each class of equal sets, their size, and the key of one text."""
    return counted.where("n > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.min("key").alias("key"))


def linked_classes(docs: DataFrame, id: str, text: str, out: str) -> tuple[DataFrame, DataFrame]:
    """(key, id, n, class) of every row, and (class, component) of the classes that links connect.

    Rows with equal sets have the same class, key is the hash of the text. Intermediate
    tables are written to ``out``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(F.col(text)).alias("key"), F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    with_sets(rows, everything=False).drop("elements").write.parquet(f"{out}/documents")
    counted = spark.read.parquet(f"{out}/documents")
    classes = class_firsts(counted)

    elements = (counted.agg(F.sum("n")).first()[0] or 0) // COUNTED
    own = own_elements(rows, elements // PART_ELEMENTS + 1)
    hopeful = classes.join(own, "class", "left").where(f"100 * coalesce(own, 0) <= {100 - PERCENT} * n").select("key").distinct()
    hopeful.write.parquet(f"{out}/hopeful")
    hopeful = spark.read.parquet(f"{out}/hopeful")
    some = rows.where(likely("key", hopeful)).join(hopeful, "key", "left_semi").dropDuplicates(["key"])
    with_sets(some, everything=True).select("class", "elements").write.parquet(f"{out}/sets")
    sets = spark.read.parquet(f"{out}/sets")

    found = sets.mapInArrow(signature_rows, "signature long, class long")
    found.write.parquet(f"{out}/signatures")
    found = spark.read.parquet(f"{out}/signatures")
    first = F.min("class").over(Window.partitionBy("signature"))
    families = components(found.select(F.col("class").alias("a"), first.alias("b"))).withColumnRenamed("id", "class")
    links = family_links(families, sets, f"{out}/links")
    return counted, components(links).withColumnRenamed("id", "class")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of the table.

    Words are separated by white space and compared with A-Z in lower case. A set holds
    the distinct runs of five words, or all words as one run if there are fewer. Documents
    link if their sets' Jaccard similarity is at least 0.8; component_id is the smallest id
    that links reach. Texts without words, and null ones, link with nothing. Rows with a
    null id take part and keep it; one that links to no other row has a null component.
    Intermediate tables are written to the work folder.
    """
    counted, joined = linked_classes(docs, id, text, new_run_dir(docs.sparkSession, "similar-sets"))
    classes = class_firsts(counted)
    smallest = joined.join(classes, "class").groupBy("component").agg(F.min("id").alias("smallest"))
    groups = classes.select("class", "id").join(joined, "class", "left").join(smallest, "component", "left")
    groups = groups.select("class", F.coalesce("smallest", "id").alias("component_id"))
    return (
        counted.select("id", "n", F.when(F.col("n") > 0, F.col("class")).alias("class")).join(groups, "class", "left")
        .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, and every row whose text has no words.

    The row with the smallest id stays, one with a null id only if no other has any. Rows
    are told apart by id and text, so repeated ids lose no other text; of rows that agree
    in both, any one stays.
    """
    spark, out = docs.sparkSession, new_run_dir(docs.sparkSession, "one-of-each")
    counted, joined = linked_classes(docs, id, text, out)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    firsts = counted.where("n > 0").groupBy("class").agg(F.min(order).alias("first"), F.count("*").alias("rows")).join(joined, "class", "left")
    best = firsts.where("component is not null").groupBy("component").agg(F.min("first").alias("best"))
    several = firsts.where("component is not null or rows > 1").join(best, "component", "left").select("class", F.coalesce("best", "first").alias("best"))
    # One line for each id and text of a group that has several rows.
    lines = counted.where("n > 0").join(several, "class").groupBy("id", "key").agg(F.max(order == F.col("best")).alias("stays"), F.count("*").alias("rows"))
    lines.where("not stays or rows > 1").select(F.col("id").alias("again"), "key", "stays").write.parquet(f"{out}/repeats")
    repeats = spark.read.parquet(f"{out}/repeats")

    key = unused(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col(text)))
    same = keyed[id].cast("long").eqNullSafe(repeats["again"]) & (keyed[key] == repeats["key"])
    # Most texts have no copy, and stay where they are.
    listed = likely(key, repeats)
    alone = keyed.where(listed).join(repeats, same, "left_anti")
    repeated = keyed.where(listed).join(repeats.where("stays"), same, "left_semi").dropDuplicates([id, key])
    return keyed.where(~listed).unionByName(alone).unionByName(repeated).drop(key)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
