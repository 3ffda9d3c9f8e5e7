"""What a batch of fetches changes: each post's earlier and new current state, from keyed state.

Between batches Spark keeps, for each post, the order key of its current
fetch and a payload that the job needs again.  When a newer fetch
arrives, the stream gives the old payload with sign -1 and the new one with
+1, so sums over posts stay current without reading anything written before.
The state lies in the stream's checkpoint and survives stops and lost executors.

Posts share states by the hash of their id, since calling Python costs far more
for each group than for each post.  A batch reads and writes only the groups that its fetches fall into.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postpulse.sources.tables import SUBMISSIONS

CHANGES = "id string, sign int, is_new boolean, payload string"

#: Groups that share a state; size it so that a group has some hundred posts.  A checkpoint keeps the number it began with.
GROUPS = 1 << 15


def _with_state(keyed: DataFrame, pick: Callable, change: Callable[[dict, dict], list[tuple]], schema: str) -> DataFrame:
    """Rows that ``change`` makes of a group's kept posts, which it updates, and the batch's picked ``(rank, payload)`` by id."""
    names = [c.split()[0] for c in schema.split(", ")]

    def update(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = zlib.decompress(bytes(state.get[0])) if state.exists else b"{}"
        best: dict[str, tuple[str, str]] = {}
        for frame in frames:
            for post, *row in zip(frame["id"], frame["rank"], frame["payload"]):
                best[post] = pick(best[post], tuple(row)) if post in best else tuple(row)
        held = json.loads(kept)
        rows = change(held, best)
        now = json.dumps(held, ensure_ascii=False).encode()
        if now != kept:
            state.update((zlib.compress(now, 1),))
        if rows:
            yield pd.DataFrame(rows, columns=names)

    grouped = keyed.withColumn("held_in", F.pmod(F.xxhash64("id"), F.lit(GROUPS)).cast("int")).groupBy("held_in")
    return grouped.applyInPandasWithState(update, schema, "held binary", "update", GroupStateTimeout.NoTimeout)


def sortable(*columns: Column) -> Column:
    """Text that sorts like whole numbers and texts in turn, nulls first."""

    def part(c: Column) -> Column:
        # Whole numbers of one width, lifted above 0; texts end with the smallest character.
        number = F.lpad((c.cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")).cast("string"), 20, "0")
        return F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), number))

    return F.concat(*map(part, columns))


def latest_fetch_order() -> Column:
    """Greater for the fetch that wins: the latest, then the most comments, then the highest score."""
    return sortable(F.unix_micros("fetched_at"), F.col("num_comments"), F.col("score"))


def post_changes(fetches: DataFrame, payload: Column, order: Column | None = None, pick: Callable = max) -> DataFrame:
    """``(id, sign, is_new, payload)``: the changes that a stream of fetches makes to the posts' current payloads.

    A post's current fetch has the greatest ``order`` (by default the latest fetch
    wins), and of equals the greatest payload, so the state doesn't depend on the
    order of arrival or on batches; with ``pick=min`` the least wins.  ``is_new`` marks the first change of a post.  A fetch that
    changes no payload gives no row; rows without an id are dropped.
    """

    def change(held: dict, best: dict) -> list[tuple]:
        rows = []
        for post, new in best.items():
            old = tuple(held[post]) if post in held else None
            if old is not None and pick(old, new) == old:
                continue
            held[post] = new
            if old is None or old[1] != new[1]:
                rows += [(post, 1, old is None, new[1])] + ([(post, -1, False, old[1])] if old else [])
        return rows

    keyed = fetches.where("id is not null").select(
        "id", (latest_fetch_order() if order is None else order).alias("rank"), F.coalesce(payload, F.lit("")).alias("payload"))
    return _with_state(keyed, pick, change, CHANGES)


def first_fetches(fetches: DataFrame) -> DataFrame:
    """Each post's row in the batch where it first arrives, the latest fetch of that batch; the state is the ids seen."""
    names = [f.name for f in SUBMISSIONS]
    # Times travel as whole microseconds, which text keeps exactly.
    row = F.to_json(F.struct(*[F.unix_micros(n).alias(n) if n == "fetched_at" else F.col(n) for n in names]))
    schema = ", ".join(f"{f.name} {'long' if f.name == 'fetched_at' else f.dataType.simpleString()}" for f in SUBMISSIONS)

    def change(held: dict, best: dict) -> list[tuple]:
        fresh = [post for post in best if post not in held]
        held.update(dict.fromkeys(fresh, 1))
        return [(best[post][1],) for post in fresh]

    keyed = fetches.where("id is not null").select("id", latest_fetch_order().alias("rank"), row.alias("payload"))
    found = _with_state(keyed, max, change, "payload string")
    return found.select(F.from_json("payload", schema).alias("r")).select(
        *[F.timestamp_micros("r.fetched_at").alias(n) if n == "fetched_at" else F.col(f"r.{n}") for n in names])
