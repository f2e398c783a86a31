"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds events of conversations in sequence: `open` starts a message, `delta` adds text
to it, `edit` replaces its text and `regenerate` discards it. Folding the events of a message in
sequence gives its final text: all that was added since the last event that set it anew.

Messages are rendered one row each, in order; the rows of a conversation, one after another, are
its training text. A message reads `<|im_start|>role`, a line break, the text, `<|im_end|>` and a line
break. Inside roles and texts each `<|` gets a backslash after its `<` (and `<\\|` one more), so
nothing there can pass for a control string and reading it back restores it. The loss covers the texts
of assistants alone.

Cases: null texts and roles count as empty. An event delivered twice counts once. A conversation of
any length is handled message by message. An empty log gives no rows.
"""
from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, message_id, kind, role, text) into (conv_id, position, role, text)."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    logs = events.groupBy("conv_id", "message_id").agg(F.array_distinct(F.sort_array(F.collect_list(event))).alias("log"))
    anew = F.filter("log", lambda e: e["kind"] != "delta")
    since = F.coalesce(F.element_at(anew, -1)["seq"], F.lit(-1))
    opened = F.filter("log", lambda e: e["kind"] == "open")
    logs = logs.withColumn("since", since).withColumn("opened", opened)
    texts = F.transform(F.filter("log", lambda e: e["seq"] >= F.col("since")), lambda e: e["text"])
    return logs.select(
        "conv_id", F.col("log")[0]["seq"].alias("position"),
        F.coalesce(F.try_element_at("opened", F.lit(-1))["role"], F.lit("")).alias("role"), F.array_join(texts, "").alias("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def render(messages: DataFrame) -> DataFrame:
    """Add `rendered` and the part of it under the loss: `loss_start` and `loss_length`, in characters."""
    # A line break would end the role, so it is written as a backslash and n.
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit(OPEN), escaped(role), F.lit("\n")), escaped(F.col("text"))
    return messages.select(
        "conv_id", "position", F.concat(head, body, F.lit(CLOSE)).alias("rendered"), F.length(head).alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length(body)).otherwise(0).alias("loss_length"))


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_back(rendered: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, text = rendered.removeprefix(OPEN).removesuffix(CLOSE).split("\n", 1)
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescaped(role)), _unescaped(text)


def transcript_digests(events: DataFrame) -> DataFrame:
    """Render the conversations of a log, read them back and return sizes and checksums of each."""
    ordered = render(final_messages(events)).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> list:
            return [conv_id, turns, whole.hexdigest(), loss_chars, loss.hexdigest(), chars]

        conv_id, turns = None, 0
        for batch in batches:
            done = []
            for message in batch.to_pylist():
                if not turns or message["conv_id"] != conv_id:
                    if turns:
                        done.append(row())
                    conv_id, turns, loss_chars, chars, whole, loss = message["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                rendered, start = message["rendered"], message["loss_start"]
                role, text = read_back(rendered)
                learned = _unescaped(rendered[start:start + message["loss_length"]])
                whole.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                turns, loss_chars, chars = turns + 1, loss_chars + len(learned), chars + len(rendered)
            yield _batch(done)
        if turns:
            yield _batch([row()])

    def _batch(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
