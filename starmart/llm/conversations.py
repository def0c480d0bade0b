"""Repair of damaged conversations with the cheapest edits that restore the order of roles.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Blank and repeated turns are deleted,
and every other turn is kept, deleted or given another role, with empty turns
inserted where one is missing.  An audit names these edits by their initials, in
order; of several cheapest audits the first in ASCII order counts.

1. Equal rows are counted, and what was said at an earlier turn is marked.
2. Turns are sorted over all tasks, so that a long conversation spreads over several,
   and cut into segments of bounded length.  Iterative-deepening A* finds the
   audit of each segment: depth first in ASCII order, under a cost bound that rises
   to the least cost which failed.  A table keeps, for each turn and last role, the
   cost that is known not to suffice from there.
3. Most conversations are one segment and so done.  For the others, a segment is
   searched for each pair of roles that it may follow and end with, and the
   cheapest chain of segments is chosen from the costs alone.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.layout import partitions_for
from starmart.session import scratch_path

SEGMENT_ROWS = 256

#: What the last turn so far was: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: An audit may lead to a given last role, or to any sound end of the conversation.
END, WAYS = 4, 20
AFTER = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
KEPT = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
REPLY = (USER, USER, ASSISTANT, USER)
NAMES = (None, "system", "user", "assistant")
#: The turns that a conversation still lacks after each last role.
TAILS = ("", "II", "I", "")

SOUND, BLANK, REPEATED, CUT_OFF = range(4)
DELETE, INSERT, REROLE, CUT_OFF_KEPT = 3, 2, 2, 1
FAR = 1 << 27

KINDS = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64()),
         "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}
SEGMENTS = ("place long, turns array<long>, roles array<string>, texts array<string>, faults array<int>, "
            "costs array<int>, audits array<string>")
CHOICES = "place long, way int, tail string"
EDITS = "step long, edit string, turn long, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
BATCH_ROWS = 512


def map_conversations(rows: DataFrame, schema: str, work: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """``work`` on the rows of each partition as tuples; both sides have conv_id first, and ``schema`` names the rest."""
    fields = [f.rsplit(" ", 1) for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind: list[pa.DataType] = []

        def read() -> Iterator[tuple]:
            for batch in batches:
                kind[:] = [batch.column(0).type]
                yield from zip(*(c.to_pylist() for c in batch.columns))
        made = work(read())
        while some := list(islice(made, BATCH_ROWS)):
            columns = [pa.array(c, k) for c, k in zip(zip(*some), kind + [KINDS[k] for _, k in fields])]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", *(name for name, _ in fields)])

    return rows.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {schema}")


def cheapest_audit(roles: list[str], faults: list[int], start: int, end: int, low: list[list[int]]) -> str | None:
    """The cheapest edits that lead from the last role ``start`` over all turns to ``end``.

    ``low`` holds, for each turn and last role, a cost that reaching ``end`` takes at
    least.  Every failed search raises it, so it can be passed on to the next start.
    """
    size, ends = len(roles), (NONE, ASSISTANT) if end == END else (end,)

    def descend(at: int, last: int, budget: int) -> str | None:
        if at == size:
            if last in ends:
                return ""
            moves = [("I", INSERT, at, REPLY[last])] if end == END else []
        else:
            moves = [("D", DELETE, at + 1, last), ("I", INSERT, at, REPLY[last])]
            if faults[at] in (SOUND, CUT_OFF):
                extra = CUT_OFF_KEPT if faults[at] == CUT_OFF else 0
                if (last, roles[at][:1]) in AFTER:
                    moves.append(("K", extra, at + 1, AFTER[last, roles[at][:1]]))
                moves.append(("R", REROLE + extra, at + 1, REPLY[last]))
        least = FAR
        for edit, price, then, role in moves:
            if price + low[then][role] <= budget:
                rest = descend(then, role, budget - price)
                if rest is not None:
                    return edit + rest
            least = min(least, price + low[then][role])
        low[at][last] = max(low[at][last], least)
        return None

    while low[0][start] <= DELETE * size + 2 * INSERT:  # all turns deleted and two inserted: no audit costs more
        found = descend(0, start, low[0][start])
        if found is not None:
            return found
    return None


def least_costs(roles: list[str], faults: list[int], end: int) -> list[list[int]]:
    """A first bound for ``cheapest_audit``: what the faults cost, and the roles that may not follow each other.

    Where two turns that stay clash, one of them is edited or a turn inserted, for
    at least two; an edited turn settles the clash before it too.
    """
    stays = {NONE, ASSISTANT} if end == END else {end}
    cost, settled, costs, system = 0, False, [], FAR
    for at in range(len(roles), -1, -1):
        if at < len(roles):
            fault, role = faults[at], roles[at][:1]
            if fault in (BLANK, REPEATED):
                cost += DELETE
            else:
                clash = not settled and KEPT.get(role) not in stays
                cost += INSERT * clash + (CUT_OFF_KEPT if fault == CUT_OFF else 0)
                settled, stays = clash, {last for last in range(END) if (last, role) in AFTER}
                system = -DELETE if role == "s" else system
        if end >= USER:
            costs.append([cost if settled or last in stays else cost + INSERT for last in range(END)])
        else:  # no user or assistant may stay, so that all turns go, but for a system turn if that is the end
            gone = DELETE * (len(roles) - at)
            costs.append([gone if last == end else gone + system if last < end else FAR for last in range(END)])
    return costs[::-1]


def search_segment(roles: list[str], faults: list[int], opens: bool, closes: bool) -> tuple[list[int], list[str | None]]:
    """Audits by the last role before the segment and at its end, with their costs.

    A cost is multiplied by eight, and the place of its audit among those with the same start is added.
    """
    audits: list[str | None] = [None] * WAYS
    for end in [END] if closes else range(END):
        low = least_costs(roles, faults, end)
        for start in [NONE] if opens else range(END):
            audits[start * 5 + end] = cheapest_audit(roles, faults, start, end, low)
    costs = [-1] * WAYS
    for start in range(END):
        ways = range(start * 5, start * 5 + 5)
        for order, way in enumerate(sorted((w for w in ways if audits[w] is not None), key=lambda w: audits[w])):
            costs[way] = 8 * audit_cost(audits[way], faults) + order
    return costs, audits


def audit_cost(audit: str, faults: Iterable[int]) -> int:
    edits = [e for e in audit if e != "I"]
    return (audit.count("D") * DELETE + audit.count("I") * INSERT + audit.count("R") * REROLE
            + sum(CUT_OFF_KEPT for e, fault in zip(edits, faults) if fault == CUT_OFF and e != "D"))


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct rows with their number of ``copies``, and whether a row is blank, cut off or said at an earlier turn."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text"))
    said = F.sha2(F.concat_ws(" ", F.length("role"), "role", "text"), 256).alias("said")
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = (rows.select(F.col("conv_id").alias("in_conv"), said, when.alias("when")).groupBy("in_conv", "said")
             .agg(F.min("when").alias("first"), F.max("when").alias("last")).where("first < last").drop("last"))
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", said)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(when > F.col("first"), REPEATED)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(SOUND))
    return (counted.join(first, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (counted["said"] == first["said"]), "left")
            .select("conv_id", "turn", "role", "text", fault.alias("fault"), "copies"))


def searched_segments(marked: DataFrame) -> DataFrame:
    """Segments of the sorted conversations with the audits that ``search_segment`` finds.

    A task knows where a conversation begins and ends, unless it is the first or
    last one that the task sees.
    """
    order = ["conv_id", "turn", "role", "text"]

    def turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turn, role, text, fault, copies in rows:
            yield conv, turn, role, None if fault in (BLANK, REPEATED) else text, fault
            for _ in range(copies - 1):
                yield conv, turn, role, None, BLANK if fault == BLANK else REPEATED

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        place, opens, seen = TaskContext.get().partitionId() << 32, False, False
        for conv, own in groupby(turns(rows), key=itemgetter(0)):
            opens, held = seen, list(islice(own, SEGMENT_ROWS))
            while held:
                following = list(islice(own, SEGMENT_ROWS))
                _, *columns = zip(*held)
                yield held, opens, not following, place, conv, columns
                held, opens, place = following, False, place + 1
            seen = True

    def finish(rows: Iterator[tuple]) -> Iterator[tuple]:
        """The end of a conversation is known once another one follows it."""
        for now, then in pairwise(chain(search(rows), [None])):
            _, opens, closes, place, conv, columns = now
            yield conv, place, *columns, *search_segment(columns[1], columns[3], opens, closes and then is not None)

    return map_conversations(marked.repartitionByRange(partitions_for(marked), *order).sortWithinPartitions(*order), SEGMENTS, finish)


def chosen_ways(segments: DataFrame) -> DataFrame:
    """The audit (``way``) that each segment of a longer conversation takes, and the ``tail`` of its last one."""
    def choose(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, key=itemgetter(0)):
            places, costs = zip(*((place, array("i", costs)) for _, place, costs in own))
            # What the rest costs after each last role, from the end of the conversation back to its beginning.
            rest, best = [8 * INSERT * len(t) for t in TAILS] + [0], []
            for own_costs in reversed(costs):
                ways = [min(((own_costs[w] + rest[w % 5], w) for w in range(start * 5, start * 5 + 5) if own_costs[w] >= 0),
                            default=(FAR, -1)) for start in range(END)]
                rest = [cost // 8 * 8 for cost, _ in ways] + [FAR]
                best.append(bytes(max(way, 0) for _, way in ways))
            last = NONE
            for place, ways in zip(places, reversed(best)):
                way, last = ways[last], ways[last] % 5
                yield conv, place, way, (TAILS + ("",))[last] if place == places[-1] else ""

    return map_conversations(segments.select("conv_id", "place", "costs").repartition("conv_id")
                             .sortWithinPartitions("conv_id", "place"), CHOICES, choose)


def repaired_segments(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Segments with their ``audit`` and the last role before them (``start``): whole conversations, and parts of longer ones.

    They are stored in shared storage first, so that their places stay the same when a task runs again.
    """
    spark, stored = turns.sparkSession, scratch_path(turns.sparkSession, "segments")
    searched_segments(marked_turns(turns)).write.parquet(stored)
    found = spark.read.parquet(stored)
    audits = F.array_compact("audits")  # a whole conversation has one start and one end, and so one audit
    whole, parts = found.where(F.size(audits) == 1), found.where(F.size(audits) > 1)
    ways = chosen_ways(parts).withColumnsRenamed({"conv_id": "in_conv", "place": "at"})
    chosen = parts.join(ways, F.col("place") == F.col("at"))
    columns = ["conv_id", "place", "turns", "roles", "texts", "faults"]
    return (whole.select(*columns, F.get(audits, F.lit(0)).alias("audit"), F.lit(NONE).alias("start")),
            chosen.select(*columns, F.concat(F.get("audits", "way"), "tail").alias("audit"), F.floor(F.col("way") / 5).alias("start")))


def edited(audit: str, last: int, roles: list[str], texts: list[str | None]) -> Iterator[tuple]:
    """(edit, number of the turn or None, role, text) of each edit; a deleted turn has no role and text."""
    at = 0
    for edit in audit:
        number = None if edit == "I" else at
        at += edit != "I"
        if edit == "D":
            yield edit, number, None, None
        elif edit == "K":
            last = AFTER[last, roles[number][:1]]
            yield edit, number, roles[number], texts[number]
        else:
            last = REPLY[last]
            yield edit, number, NAMES[last], "" if number is None else texts[number]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in order: conv_id, step, edit, turn, role and text after it.

    ``turns`` has conv_id, turn, role and text.  The repaired conversation is what
    was not deleted (D); K is kept, R given another role, and I inserted.  Rows are
    taken by turn, nulls first, then by role and text.  A null role or text counts
    as one blank, a null conv_id as a conversation of its own, and repeated rows as
    repeated turns.  Other columns are ignored.
    """
    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, place, numbers, roles, texts, _, audit, start in rows:
            for step, (edit, number, role, text) in enumerate(edited(audit, start, roles, texts)):
                yield conv, place * 1024 + step, edit, None if number is None else numbers[number], role, text

    whole, parts = repaired_segments(turns)
    return map_conversations(whole.unionByName(parts), EDITS, edits)


def report_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair and its cost, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last one.
    Each row counts under its first fault: blank, duplicate or truncated.
    ``illegal`` counts neighbours whose roles may not follow each other.  Null and
    repeated rows are treated as in ``repair_conversations``.
    """
    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, key=itemgetter(0)):
            faults, illegal, cost, audits, gaps, turn = Counter(), 0, 0, [], 0, None
            before, separator, lines = None, "", hashlib.sha256()
            for _, _, numbers, roles, texts, own_faults, audit, start in own:
                faults.update(own_faults)
                cost += audit_cost(audit, own_faults)
                audits.append(audit)
                for number, role in zip(numbers, roles):
                    if turn is not None and number != turn:
                        gaps += number - turn - 1
                    turn = number
                    illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                for edit, _, role, text in edited(audit, start, roles, texts):
                    if edit != "D":
                        lines.update(f"{separator}{role}:{text}".encode())
                        separator = "\n"
            yield (conv, gaps, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal, cost, "".join(audits), lines.hexdigest())

    whole, parts = repaired_segments(turns)
    return map_conversations(whole, REPORT, report).unionByName(map_conversations(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "place"), REPORT, report))
