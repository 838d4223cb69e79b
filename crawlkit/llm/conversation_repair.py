"""Repair the structure of conversations with the cheapest edits, found once for all that end alike.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. A turn can be kept, given to
another role, deleted, or a missing one inserted with an empty text. Blank and
repeated turns must be deleted; keeping one that was cut short costs extra.

A conversation's signature has one letter for each turn: its role, and whether
the turn may stay. Signatures are minimised from the end: they are sorted by
their last letters, so those that end alike follow each other and share the
nodes of one acyclic automaton. Each node holds, for each state of the grammar,
the cost of the rest and the first edit of the best way there. Equal signatures
are looked up once, however many conversations have them.

Turns are ordered by ``turn`` (nulls first), then role, then text. A null role
is a role of its own and a null text is empty. Rows with a null ``conv_id``
form one conversation. A repeated row is a repeated turn. Other columns are
left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.frames import sized, written

#: What edits cost, and what a turn that was cut short costs if it stays.
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: States of the grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: Where a role leads from each state; what is missing isn't allowed.
STEPS = {("s", START): SYSTEM, ("u", START): ASKED, ("u", SYSTEM): ASKED, ("u", ANSWERED): ASKED, ("a", ASKED): ANSWERED}
#: The role that an inserted turn or one that changes its role takes in each state.
WANTED = "uuau"
#: Neighbouring roles of a sound conversation.
SOUND = ("su", "ua", "au")
#: Consecutive turns that are put together before whole conversations are.
PIECE_BITS = 14

Node = list[tuple[int, str]]


def _with_inserts(node: Node) -> Node:
    """Let every state also reach the next one by an inserted turn."""
    for _ in range(3):
        node = [min(node[q], (INSERT + node[STEPS[WANTED[q], q]][0], "I")) for q in range(4)]
    return node


#: After the last turn: a conversation may end where it is complete or empty.
END = _with_inserts([(0, ""), (10**9, ""), (10**9, ""), (0, "")])


def node_before(letter: str, after: Node) -> Node:
    """Cost and first edit for each state in front of a turn, from those behind it.

    Letters are s, u, a, and o for other roles; in upper case the turn was cut
    short, and ``-`` must go. Equal costs go to the smaller edit, and no edit
    leads to two states, so the audit is the smallest in ASCII order.
    """
    node = []
    for q in range(4):
        ways = [(DELETE + after[q][0], "D")]
        if letter != "-":
            extra = CUT_SHORT if letter.isupper() else 0
            kept = STEPS.get((letter.lower(), q))
            if kept is not None:
                ways.append((extra + after[kept][0], "K"))
            ways.append((REROLE + extra + after[STEPS[WANTED[q], q]][0], "R"))
        node.append(min(ways))
    return _with_inserts(node)


def read_audit(signature: str, path: list[Node]) -> tuple[int, str, str]:
    """Total cost, edits and the role each gives; ``path[i]`` is the node in front of the last ``i`` turns."""
    left, state, edits, roles = len(signature), START, [], []
    while edit := path[left][state][1]:
        letter = signature[len(signature) - left].lower() if left else ""
        role = "-" if edit == "D" else letter if edit == "K" else WANTED[state]
        edits.append(edit)
        roles.append(role)
        if edit != "D":
            state = STEPS[role, state]
        if edit != "I":
            left -= 1
    return path[-1][START][0], "".join(edits), "".join(roles)


def best_audits(signatures: DataFrame) -> DataFrame:
    """``cost``, ``audit`` and ``roles`` of every distinct ``signature``.

    A task walks its part of the sorted signatures and keeps the nodes of the
    current one only, so memory grows with the longest, not with their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, last = [END], ""
        for batch in batches:
            found = []
            for ending in batch.column("ending").to_pylist():
                shared = 0
                for a, b in zip(last, ending, strict=False):
                    if a != b:
                        break
                    shared += 1
                del path[shared + 1 :]
                for letter in ending[shared:]:
                    path.append(node_before(letter, path[-1]))
                last = ending
                found.append((ending[::-1], *read_audit(ending[::-1], path)))
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            types = (pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                ["signature", "cost", "audit", "roles"],
            )

    endings = signatures.select(F.reverse("signature").alias("ending")).distinct()
    count = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = endings.repartitionByRange(count, "ending").sortWithinPartitions("ending")
    return ordered.mapInArrow(run, "signature string, cost long, audit string, roles string")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their place in the table's order (``at``), and whether they are blank or end in a full stop.

    The table is cut into ranges, so that a long conversation spans several tasks.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    count = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", "text"]
    turns = (
        conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
        .repartitionByRange(count, *order[:3])
        .sortWithinPartitions(*order)
        .select(
            F.monotonically_increasing_id().alias("at"),
            "*",
            F.md5("text").alias("digest"),
            (last == "").alias("blank"),
            last.isin(".", "!", "?").alias("ended"),
        )
    )
    return written(turns, "turns")


def _unsound(initials: Column, behind: Column) -> Column:
    """How many neighbours, in two arrays of initials of which one is a turn behind, don't belong together."""
    joined = F.zip_with(initials, behind, lambda a, b: F.concat(a, b).isin(*SOUND))
    return F.size(F.filter(joined, lambda sound: ~sound)).cast("long")


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its ``signature`` and how many faults of each kind it has.

    The letters of a long conversation are first joined piece by piece.
    """
    firsts = turns.where("not blank").groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at"))
    told = turns.select("conv_id", "at", "role", "blank", "ended").join(
        firsts.select("at", F.lit(True).alias("first")), "at", "left"
    )
    duplicate = ~F.col("blank") & F.col("first").isNull()
    gone = F.col("blank") | duplicate
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(gone, "-").when(F.col("ended"), letter).otherwise(F.upper(letter))
    pieces = told.groupBy("conv_id", F.shiftright("at", PIECE_BITS).alias("piece")).agg(
        F.count_if("blank").alias("blank"),
        F.count_if(duplicate).alias("duplicate"),
        F.count_if(~gone & ~F.col("ended")).alias("truncated"),
        F.array_sort(F.collect_list(F.struct("at", initial.alias("initial"), letter.alias("letter")))).alias("items"),
    )
    ends = F.struct(
        "piece",
        F.array_join("items.letter", "").alias("letters"),
        _unsound(F.expr("slice(items.initial, 1, size(items) - 1)"), F.expr("slice(items.initial, 2, size(items))")).alias("unsound"),
        F.get("items.initial", F.lit(0)).alias("head"),
        F.element_at("items.initial", -1).alias("tail"),
    )
    whole = pieces.select("conv_id", "blank", "duplicate", "truncated", ends.alias("ends")).groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.sum("ends.unsound").alias("unsound"),
        F.array_sort(F.collect_list("ends")).alias("ends"),
    )
    borders = _unsound(F.expr("slice(ends.tail, 1, size(ends) - 1)"), F.expr("slice(ends.head, 2, size(ends))"))
    return whole.select(
        "conv_id",
        "blank",
        "duplicate",
        "truncated",
        (F.col("unsound") + borders).alias("illegal"),
        F.array_join("ends.letters", "").alias("signature"),
    )


def turn_gaps(turns: DataFrame) -> DataFrame:
    """How many turn numbers are missing between the first and the last of each conversation."""
    once = turns.select("conv_id", "turn").distinct()
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return once.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))


def _beside(table: DataFrame, more: DataFrame) -> DataFrame:
    """Join the columns of another table by ``conv_id``; nulls are equal."""
    named = more.withColumnRenamed("conv_id", "_same")
    return table.join(named, F.col("conv_id").eqNullSafe(F.col("_same")), "left").drop("_same")


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Faults, gaps and the cheapest repair of every conversation, for turns from :func:`ordered_turns`.

    ``audit`` has the initial of each edit (keep, rerole, delete, insert) in
    order, and ``roles`` the initial of the role that the turn has afterwards.
    """
    faults = written(conversation_faults(turns), "conversation-faults")
    audits = sized(written(best_audits(faults.select("signature")), "audits"))
    return written(_beside(faults.join(audits, "signature"), turn_gaps(turns)).drop("signature"), "conversation-audits")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    Each task holds one audit at a time and lets the turns stream past it. The
    turns of a conversation follow each other in the result.
    """
    names = {"u": "user", "a": "assistant"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, roles, step, place = None, "", "", 0, 0
        out: list[tuple] = []

        def insert() -> None:
            nonlocal step, place
            while step < len(audit) and audit[step] == "I":
                out.append((conversation, place, names[roles[step]], "", "I"))
                step, place = step + 1, place + 1

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found, at, role, text, new_audit, new_roles = row
                if at < 0:
                    insert()
                    conversation, audit, roles, step, place = found, new_audit, new_roles, 0, 0
                    continue
                insert()
                edit = audit[step]
                if edit != "D":
                    out.append((conversation, place, role if edit == "K" else names[roles[step]], text, edit))
                    place += 1
                step += 1
            yield _turn_batch(out, batch.schema.field("conv_id").type)
            out.clear()
        insert()
        if out:
            yield _turn_batch(out, batch.schema.field("conv_id").type)

    none = F.lit(None).cast("string")
    plans = audits.select("conv_id", F.lit(-1).cast("long").alias("at"), none.alias("role"), none.alias("text"), "audit", "roles")
    rows = turns.select("conv_id", "at", "role", "text", none.alias("audit"), none.alias("roles")).unionByName(plans)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "at")
        .mapInArrow(run, f"conv_id {kind}, place long, role string, text string, edit string")
    )


def _turn_batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 5
    types = (key, pa.int64(), pa.string(), pa.string(), pa.string())
    arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["conv_id", "place", "role", "text", "edit"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for the result of :func:`repaired_turns`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            done = []
            for found, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = found, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _digest_batch(done, kind)
        if digest:
            yield _digest_batch([(conversation, digest.hexdigest())], kind)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def _digest_batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, key), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest audit and a digest of the repaired turns of every conversation."""
    turns = ordered_turns(conversations)
    audits = conversation_audits(turns)
    digests = _beside(audits, conversation_digests(repaired_turns(turns, audits)))
    return digests.select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
