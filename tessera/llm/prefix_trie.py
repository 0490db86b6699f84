"""A prefix trie of conversations: which beginnings they share, and what sharing them saves.

Each turn gets an id, a digest of its role and text, so a conversation is a
sequence of ids.  Equal conversations become one sequence with a weight.  The
trie is built as a burst trie: sequences lie in containers under a trie head,
the turns that they all begin with.  A container with too many sequences
bursts: it becomes a trie node, and its sequences go to new containers by their
next turn id.  What is left are containers small enough for a task, which are
sorted and swept into nodes.  Turns that all sequences of a container share are
taken in one step, so the number of steps follows the branching, not the length
of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import materialize

#: Sequences that a container may hold before it bursts.
CONTAINER_ROWS = 256
#: Bytes of a turn id.
ID_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

ENDS = pa.schema([("sequence", pa.binary()), ("ends", pa.string())])
JOINED = pa.schema([("sequence", pa.binary()), ("first", pa.int64()), ("last", pa.int64()), ("ids", pa.string())])
NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("above", pa.list_(pa.binary()))])

NODE_SQL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
            "saved_tokens bigint, ends_sha256 string, above array<binary>")


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[column.to_pylist() for column in batch.columns])


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def conversations_of(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of structs of ``role`` and ``text``.

    Turns are ordered by number, null first; turns with one number by role and
    text.  A null role or text counts as empty; repeated rows are repeated turns.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conversation).alias("conversation")).agg(
        F.sort_array(F.collect_list(row)).alias("turns"))
    return grouped.select(F.col("conversation").alias(conversation), F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def digest(value: Column) -> Column:
    """The first bytes of the SHA-256, as many as a turn id has."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, ID_BYTES)


def id_digests(spark: SparkSession, members: DataFrame) -> DataFrame:
    """``sequence`` and ``ends``: the SHA-256 of the ids of its members, ascending and joined by commas.

    Very many conversations may be equal.  Their ids are sorted over all tasks
    and joined there, so the task that hashes them reads few, long rows.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [(sequence, [i for _, i in group]) for sequence, group in groupby(rows_of(batch), itemgetter(0))]
            yield batch_of([(sequence, ids[0], ids[-1], ",".join(map(str, ids))) for sequence, ids in groups], JOINED)

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, hashed = None, None
        for batch in batches:
            done = []
            for sequence, ids in rows_of(batch):
                if sequence == now:
                    hashed.update(b"," + ids.encode())
                    continue
                if hashed:
                    done.append((now, hashed.hexdigest()))
                now, hashed = sequence, hashlib.sha256(ids.encode())
            yield batch_of(done, ENDS)
        if hashed:
            yield batch_of([(now, hashed.hexdigest())], ENDS)

    joined = (members.select("sequence", "id").filter("id is not null").repartitionByRange("sequence", "id")
              .sortWithinPartitions("sequence", "id")
              .mapInArrow(join, "sequence binary, first bigint, last bigint, ids string"))
    return (joined.repartition("sequence").sortWithinPartitions("sequence", "first", "last")
            .select("sequence", "ids").mapInArrow(hash_ids, "sequence binary, ends string"))


def sequences(spark: SparkSession, conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """Distinct conversations: turn ids as ``key``, text ``sizes``, ``n`` members, their ``first`` id, and ``ends``."""
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    turn_id = F.transform(turns, lambda t: digest(F.concat(
        F.char_length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"), F.coalesce(t["role"], F.lit("")),
        F.coalesce(t["text"], F.lit("")))))
    # Hexadecimal, as only strings can be joined from an array.
    rows = conversations.select(
        F.col(id_col).alias("id"), F.unhex(F.concat_ws("", F.transform(turn_id, F.hex))).alias("key"),
        F.transform(turns, lambda t: F.coalesce(F.char_length(t["text"]), F.lit(0))).alias("sizes"))
    rows = materialize(spark, rows.withColumn("sequence", digest(F.col("key"))), name="turn-ids")
    distinct = rows.groupBy("sequence", "key", "sizes").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    return distinct.join(id_digests(spark, rows.select("sequence", "id")), "sequence", "left").select(
        "key", "sizes", "n", "first", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends"))


def common_turns(a: bytes, b: bytes, known: int = 0) -> int:
    """How many turns two keys share from the start on, of which the first ``known`` are known."""
    while a[known * ID_BYTES:(known + 1) * ID_BYTES] == b[known * ID_BYTES:(known + 1) * ID_BYTES] != b"":
        known += 1
    return known


def shared_turns(low: Column, high: Column) -> Column:
    """``common_turns`` as a column."""
    shorter = F.floor(F.least(F.length(low), F.length(high)) / ID_BYTES).cast("int")

    def same(turn: Column) -> Column:
        a, b = (F.substring(key, ID_BYTES * turn + 1, F.lit(ID_BYTES)) for key in (low, high))
        return (turn < shorter) & (a == b)

    return (F.array_position(F.transform(F.sequence(F.lit(0), shorter), same), False) - 1).cast("int")


def sweep_container(entry: int, parent, rows: list[tuple]) -> Iterator[tuple]:
    """The nodes of a container from its sequences, sorted by key: those at depth ``entry`` and deeper.

    A row has the key, text sizes, number of members, smallest id and digest of
    ids.  The first node is the container's own.
    """
    nodes, path, last = [], [], b""
    for key, sizes, members, first, ends in rows:
        # Nodes are [depth, parent, size, members, smallest id, children, leaves, saved, ends].
        del path[(common_turns(last, key, entry) if path else entry - 1) - entry + 1:]
        for depth in range(entry + len(path), len(key) // ID_BYTES + 1):
            size = sizes[depth - 1] if depth else 0
            nodes.append([depth, path[-1] if path else None, size, 0, None, 0, 0, 0, NO_ENDS])
            path.append(nodes[-1])
        last = key
        node = path[-1]
        node[3], node[4], node[8] = members, first, ends
    for node in reversed(nodes):
        node[6] = max(node[6], 1)
        node[7] += (node[3] - 1) * node[2]
        above = node[1]
        if above:
            above[3] += node[3]
            above[4] = min((i for i in (above[4], node[4]) if i is not None), default=None)
            above[5] += 1
            above[6] += node[6]
            above[7] += node[7]
    for depth, above, _, members, first, children, leaves, saved, ends in nodes:
        yield first, depth, above[4] if above else parent, members, children, leaves, saved, ends


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep sorted containers into nodes; only a container's first node keeps ``above``."""
    done = []
    for _, group in groupby((row for batch in batches for row in rows_of(batch)), itemgetter(0)):
        rows = list(group)
        _, entry, parent, above = rows[0][:4]
        done += [(*node, None if i else above)
                 for i, node in enumerate(sweep_container(entry, parent, [row[4:] for row in rows]))]
        if len(done) > 10_000:
            yield batch_of(done, NODES)
            done = []
    yield batch_of(done, NODES)


def conversation_trie(spark: SparkSession, conversations: DataFrame, id_col: str = "conv_id",
                      turns_col: str = "turns", container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """One row per trie node, that is per distinct sequence of first turns; the root has none.

    ``conversations`` have a whole number as id and an array of ``role`` and
    ``text``.  Conversations that begin with a node's turns are its members.

    ``conv_id``: the smallest id of a member; ``parent_conv_id``: that of the node above.
    ``n_convs``, ``n_children``: members, and nodes right below.
    ``n_leaves``: nodes of the subtree without children, itself included.
    ``saved_tokens``: characters saved if the last text of each node of the subtree is kept once, not per member.
    ``ends_sha256``: digest of the ids of members that end here, ascending and joined by commas.

    A null array is a conversation without turns, a member of the root only.  A
    null role or text counts as empty.  Rows with one id are members each; rows
    without an id count as members, but aren't shown by id.  An empty table
    has no nodes.
    """
    rows = materialize(spark, sequences(spark, conversations, id_col, turns_col).select(
        F.lit(b"").alias("container"), F.lit(0).alias("entry"), F.lit(None).cast("bigint").alias("parent"),
        F.array().cast("array<binary>").alias("above"), "key", "sizes", "n", "first", "ends"), name="sequences")
    kept, bursts = [], []
    while True:
        held = rows.groupBy("container", "entry", "parent", "above").agg(
            F.count("*").alias("rows"), F.min(F.struct("key", "sizes", "ends")).alias("low"),
            F.max("key").alias("high"), F.sum("n").alias("n"), F.min("first").alias("first"))
        # The root always bursts, so that its containers are spread over the tasks.
        crowded = materialize(spark, held.filter((F.col("rows") > container_rows) | (F.col("entry") == 0)).withColumn(
            "shared", shared_turns(F.col("low.key"), F.col("high"))), name="burst-containers")
        bursts.append(crowded)
        if crowded.isEmpty():
            kept.append(rows)
            break
        kept.append(rows.join(crowded.select("container"), "container", "left_anti"))
        burst = rows.join(crowded.select("container", "shared", F.col("first").alias("head")), "container").filter(
            F.length("key") > ID_BYTES * F.col("shared"))
        rows = materialize(spark, burst.select(
            digest(F.substring(F.col("key"), F.lit(1), ID_BYTES * (F.col("shared") + 1))).alias("container"),
            (F.col("shared") + 1).alias("entry"), F.col("head").alias("parent"),
            F.array_append("above", F.col("container")).alias("above"), "key", "sizes", "n", "first", "ends"),
            name="containers")
    swept = materialize(spark, reduce(DataFrame.unionByName, kept).repartition("container").sortWithinPartitions(
        "container", "key").mapInArrow(sweep, NODE_SQL), name="trie-nodes")
    return head_nodes(reduce(DataFrame.unionByName, bursts), swept).unionByName(swept.drop("above"))


def head_nodes(bursts: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes of containers that burst: the turns that their sequences share, from ``entry`` to ``shared``."""
    def saved_from(depth: Column) -> Column:
        first = F.greatest(depth, F.lit(1))
        sizes = F.slice("low.sizes", first, F.greatest(F.col("shared") - first + 1, F.lit(0)))
        return (F.col("n") - 1) * F.aggregate(sizes, F.lit(0).cast("bigint"), lambda total, size: total + size)

    below = swept.filter("above is not null").select("above", F.col("n_leaves").alias("leaves"), F.col(
        "saved_tokens").alias("saved")).unionByName(bursts.select(
            "above", F.lit(0).cast("bigint").alias("leaves"), saved_from(F.col("entry")).alias("saved")))
    # A container adds to every head above it, and is a child of the last one.
    totals = below.select(F.posexplode("above").alias("at", "container"), "leaves", "saved", F.size("above").alias(
        "heads")).groupBy("container").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
                                           F.count_if(F.col("at") == F.col("heads") - 1).alias("children"))
    depth = F.col("depth")
    last = depth == F.col("shared")
    ended = last & (F.length("low.key") == ID_BYTES * F.col("shared"))
    heads = bursts.join(totals, "container", "left").withColumn("depth", F.explode(F.sequence("entry", "shared")))
    return heads.select(
        F.col("first").alias("conv_id"), depth.cast("bigint").alias("depth"),
        F.when(depth == F.col("entry"), F.col("parent")).otherwise(F.col("first")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(last, F.coalesce("children", F.lit(0))).otherwise(1).cast("bigint").alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"),
        (F.coalesce("saved", F.lit(0)) + saved_from(depth)).alias("saved_tokens"),
        F.when(ended, F.col("low.ends")).otherwise(NO_ENDS).alias("ends_sha256"))
