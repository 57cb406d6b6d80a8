"""Near-duplicate documents by a forest of sorted MinHash signatures.

The steps, each a Spark job over all documents:

1. Every text becomes its set of word shingles, and the set a fingerprint and a
   signature of MinHash values. Equal sets are one class from here on, so a
   thousand copies cost as much as one.
2. A tree is the list of all classes sorted by its own part of the signature.
   Documents with much in common agree in the first values and so stand together,
   in crowded regions by a long common prefix, in empty ones by a short one: the
   depth follows the region. Every class is paired with its neighbours there.
3. Pairs whose signatures as a whole agree too rarely are dropped. The rest are
   confirmed on the full shingle sets; first one pair for each class, and then those
   whose classes are still apart, for the others can't change the groups.
4. In a crowded region a class has more likely partners than neighbours. The classes
   of such regions are compared by their rarest shingles: two sets that are alike
   enough have one in common there. First each class meets the one with most links
   among those that share a shingle with it, as versions of one text often resemble
   only their original; then all pairs that are still apart are compared.
5. Confirmed links make groups; the smallest id of a group stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches, stored, utf8
from edgeprof.llm.components import components, merged

TREES = 20
OWN = 6            # values of the signature that a tree has for itself
DEPTH = 2 * OWN    # values by which it sorts: its own, then those of the next tree
LEAST_PREFIX = 2   # neighbours must agree in so many first values
NEIGHBOURS = 3     # candidates on either side
HEAD_PREFIXES = (2, 4)  # in regions of such prefixes, the smallest id is a candidate for all
CROWDED_PREFIX = 4  # a region is crowded if more classes than neighbours agree in so many values
BUCKETS = 1 << 20  # counts of shingles by hash, to tell rare ones from frequent ones
MOST_BROADCAST_IDS = 4_000_000
AT_ONCE = 1 << 16  # shingles hashed at a time, so that long texts need no more memory

_MIX = np.random.default_rng(20_240_229).integers(0, 1 << 32, (2, TREES * OWN, 1), dtype=np.uint32)
_MIX[0] |= 1


class WordHashes(dict):
    """64-bit hashes of words, kept for words seen before."""

    MOST = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_HASHES = WordHashes()


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z lower-cased.

    A text with fewer words than a shingle has one shingle, all of its words; a text
    without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed ^= hashes[k:len(words) - size + 1 + k]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values of a set, 16 bits each."""
    low = shingles.astype(np.uint32)
    least = np.full(TREES * OWN, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), AT_ONCE):
        part = (low[at:at + AT_ONCE] ^ _MIX[1]) * _MIX[0]
        np.minimum(least, part.min(axis=1), out=least)
    return (least ^ (least >> np.uint32(16))).astype(">u2").tobytes()


def sketch(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (fingerprint) and ``signature`` per row;
    the last two are null for texts without words."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, signatures = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, shingle)
                counts.append(len(shingles))
                ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "signature"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return map_batches(given, make,
                       "doc_id long, n_shingles long, set_id binary, signature binary")


def standing_together(tree: np.ndarray, key: np.ndarray, doc: np.ndarray, size: np.ndarray,
                      percent: int) -> np.ndarray:
    """Candidate pairs (two rows of ids) among sorted rows of trees; a class of a crowded
    region is also paired with itself.

    Pairs are near neighbours, and every document with the smallest id of its region:
    versions of one text often resemble the first more than each other. The sizes of the
    sets must allow the similarity.
    """
    at, found = np.arange(len(doc)), []
    for step in range(1, NEIGHBOURS + 1):
        near = ((tree[step:] == tree[:-step])
                & (key[step:, :LEAST_PREFIX] == key[:-step, :LEAST_PREFIX]).all(axis=1))
        found.append(np.stack([at[step:][near], at[:-step][near]]))
    for depth in HEAD_PREFIXES:
        new = np.ones(len(doc), bool)
        new[1:] = (tree[1:] != tree[:-1]) | (key[1:, :depth] != key[:-1, :depth]).any(axis=1)
        region = np.cumsum(new) - 1
        order = np.lexsort((doc, region))
        head = order[np.flatnonzero(new)]  # regions keep their places when sorted by id inside
        found.append(np.stack([at, head[region]]))
    one, two = np.concatenate(found, axis=1)
    fits = 100 * np.minimum(size[one], size[two]) >= percent * np.maximum(size[one], size[two])
    pairs = np.stack([doc[one[fits]], doc[two[fits]]])
    crowd = ((tree[NEIGHBOURS:] == tree[:-NEIGHBOURS])
             & (key[NEIGHBOURS:, :CROWDED_PREFIX] == key[:-NEIGHBOURS, :CROWDED_PREFIX]).all(axis=1))
    crowd = np.concatenate([doc[NEIGHBOURS:][crowd], doc[:-NEIGHBOURS][crowd]])
    pairs = np.concatenate([pairs[:, pairs[0] != pairs[1]], np.stack([crowd, crowd])], axis=1)
    return np.unique(np.sort(pairs, axis=0), axis=1)


def tree_candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``a`` < ``b`` of classes that stand together in some tree, and
    ``a`` = ``b`` for classes of crowded regions.

    Trees are sorted across partitions, so a crowded region spans many tasks.
    """
    rows = classes.select(F.posexplode(F.expr(
        f"transform(sequence(0, {TREES - 1}), t -> substring("
        f"concat(signature, substring(signature, 1, {2 * OWN})), t * {2 * OWN} + 1, {2 * DEPTH}))"))
        .alias("tree", "key"), "doc_id", "n_shingles")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            key = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u2").reshape(-1, DEPTH)
            own = (np.asarray(batch.column(0)), key, np.asarray(batch.column(2)), np.asarray(batch.column(3)))
            if rows:  # the last rows of the batch before have neighbours in this one
                own = tuple(np.concatenate([x[-NEIGHBOURS:], y]) for x, y in zip(rows, own))
            rows = own
            pairs = standing_together(*rows, percent)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])],
                                             names=["a", "b"])

    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees = (rows.repartitionByRange(parts, "tree", "key", "doc_id")
             .sortWithinPartitions("tree", "key", "doc_id"))
    return map_batches(trees, pair, "a long, b long").distinct()


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures agree often enough for a similarity of ``percent``.

    The bound lies four standard deviations below it.
    """
    share, n = percent / 100, TREES * OWN
    least = int(n * share - 4 * (n * share * (1 - share)) ** 0.5)

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, n)
                        for k in (2, 3))
            enough = pa.array((one == two).sum(axis=1) >= least)
            yield batch.select(["a", "b"]).filter(enough)

    def side(name: str) -> DataFrame:
        return classes.select(F.col("doc_id").alias(name), F.col("signature").alias(f"of_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
    return map_batches(both, agree, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity, counted exactly."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(lambda text: shingle_set(text, shingle))
        for batch in batches:
            linked = []
            for one, two in zip(batch.column(2), batch.column(3)):
                x, y = known(one.as_py()), known(two.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"of_{name}"))

    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "of_a", "of_b")
    return map_batches(both, check, "a long, b long")


def rarest_shingles(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``token``, ``doc_id``, ``n`` (size of the set) and ``at`` (place of the token) for the
    rarest shingles of every set, as many as it takes for sets alike enough to share one.

    Any order of the shingles that is the same for all sets finds all pairs; the counts
    behind it only keep frequent shingles out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(1):
                np.add.at(total, shingle_set(text.as_py(), shingle) % np.uint64(BUCKETS), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    given = texts.select("doc_id", "text")
    counted = map_batches(given, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[np.asarray(counted["bucket"])] = np.asarray(counted["n"])
    known = texts.sparkSession.sparkContext.broadcast(counts)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, tokens, sizes = batch.slice(start, 256), [np.empty(0, np.uint64)], []
                for text in part.column(1):
                    own = shingle_set(text.as_py(), shingle)
                    order = np.argsort(known.value[own % np.uint64(BUCKETS)], kind="stable")
                    tokens.append(own[order[:len(own) + percent * -len(own) // 100 + 1]])
                    sizes.append(len(own))
                held = [len(t) for t in tokens[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)),
                     pa.array(np.repeat(np.asarray(part.column(0)), held)), pa.array(np.repeat(sizes, held)),
                     pa.array(np.concatenate([np.arange(k) for k in held]))], names=["token", "doc_id", "n", "at"])

    return map_batches(given, first, "token long, doc_id long, n long, at long")


def still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose ends are in different groups."""
    of_a, of_b = (groups.toDF(name, f"of_{name}") for name in "ab")
    return (pairs.join(of_a, "a", "left").join(of_b, "b", "left")
            .where("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b"))


def crowded_groups(groups: DataFrame, links: DataFrame, classes: DataFrame, texts: DataFrame,
                   shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``groups`` after ``links`` and each class of ``texts`` meeting those with most links,
    and the links that these groups lack to join all that are alike enough."""
    tokens = stored(rarest_shingles(texts, shingle, percent), "rarest-shingles")
    degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
    rank = F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), (-F.col("doc_id")).alias("id"))
    heads = (tokens.join(degrees, "doc_id", "left").groupBy("token")
             .agg(F.max(rank).alias("most"), F.count("*").alias("held"))
             .where("held > 1").select("token", (-F.col("most.id")).alias("head")))
    met = (tokens.join(heads, "token").where("doc_id <> head")
           .select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")).distinct())
    near = likely(still_apart(met, groups), classes, percent)
    groups = stored(merged(groups, links.union(confirmed(near, texts, shingle, percent))), "groups")

    placed = (tokens.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    split = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(split.select("token"), "token", "left_semi"), "split-shingles")
    # From the first shingle that two sets share, both must be long enough for the similarity.
    pairs = (placed.alias("x").join(placed.alias("y"), "token")
             .where("x.doc_id < y.doc_id AND x.component <> y.component")
             .where(f"{100 + percent} * least(x.n - x.at, y.n - y.at) >= {percent} * (x.n + y.n)")
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    return groups, confirmed(likely(pairs, classes, percent), texts, shingle, percent)


def groups_of_rows(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` of every row, looked up by its ``set_id``.

    All rows of a set would meet in one task of a join. So sets with more than a thousandth
    of all rows, which are fewer than a thousand, are sent to the rows instead."""
    total = sets.agg(F.sum("rows")).first()[0] or 0
    frequent = F.broadcast(sets.where(F.col("rows") * 1000 > total))
    found = (rows.join(frequent, "set_id"), rows.join(frequent, "set_id", "left_anti").join(sets, "set_id"))
    return found[0].select("doc_id", "component").union(found[1].select("doc_id", "component"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked when their sets of ``shingle`` words share at least
    ``percent`` of their union. ``component_id`` is the smallest id that links reach,
    and ``kept`` marks the documents that have it. Null and empty texts have no set,
    link with nothing and are kept; so are rows without an id. Of rows that repeat an
    id, all get the answer of that id.
    """
    sketched = stored(sketch(docs, shingle), "sketches")
    known = sketched.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    first = stored(known.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")), "classes")
    classes = (known.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .dropDuplicates(["doc_id"]))
    together = stored(tree_candidates(classes, percent), "standing-together")
    candidates = stored(likely(together.where("a < b"), classes, percent), "candidates")
    crowded = together.where("a = b").select(F.col("a").alias("doc_id"), F.lit(True).alias("crowded"))
    wanted = stored(candidates.select(F.explode(F.array("a", "b")).alias("doc_id"), F.lit(False).alias("crowded"))
                    .union(crowded).groupBy("doc_id").agg(F.max("crowded").alias("crowded")), "wanted-ids")
    if wanted.count() <= MOST_BROADCAST_IDS:  # beyond it, texts are shuffled behind Spark's own filter
        wanted = F.broadcast(wanted)
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
                   .join(wanted, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")

    one_each = candidates.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(confirmed(one_each, texts, shingle, percent), "links")
    groups = components(links)
    apart = still_apart(candidates.join(one_each, ["a", "b"], "left_anti"), groups)
    links = stored(links.union(confirmed(apart, texts, shingle, percent)), "links")
    groups, more = crowded_groups(groups, links, classes, texts.where("crowded"), shingle, percent)
    # Only classes are grouped; each row then takes the group of its set. A repeated id may have
    # several sets, which belong together.
    repeated = known.groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    several = stored(known.join(repeated, "doc_id", "left_semi").join(first, "set_id").select("doc_id", "first").distinct(),
                     "classes-of-one-id")
    same_id = several.join(several.groupBy("doc_id").agg(F.min("first").alias("a")), "doc_id").select("a", "first")
    groups = merged(groups, more.union(same_id))
    sets = stored(first.join(groups.withColumnRenamed("node", "first"), "first", "left")
                  .select("set_id", "rows", F.coalesce("component", "first").alias("component")), "groups-of-sets")
    answers = groups_of_rows(known, sets).groupBy("doc_id").agg(F.min("component").alias("component"))
    return (sketched.join(answers, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
