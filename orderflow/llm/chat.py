"""Chat conversations as training text, with a loss mask aligned to the tokens.

A conversation is rendered whole and encoded once. Each turn reads

    <|turn|>ROLE<|says|>TEXT<|end|>

and the three marks are tokens of their own. Marks of this and other common
templates inside roles or texts are disarmed by a backslash behind their first
character (``<|`` becomes ``<\\|``, ``[INST]`` becomes ``[\\INST]``); where
backslashes already stand there, one is added, so that taking one away again
gives back the exact text.

Loss falls on what assistants say. Their texts' places in the rendered string
are sorted spans; the tokens' offsets are sorted too, so a binary search finds
the tokens that each span covers.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = MARKS = ("<|turn|>", "<|says|>", "<|end|>")
LOSS_ROLE = "assistant"
_ARMED = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
_DISARMED = re.compile(r"([<\[])(\\*)\\(?=\||/?s>|/?INST\]|</?SYS>>)")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = (
    "conv_id bigint, formatted string, ids array<int>, token_ends array<int>, loss_from array<int>, loss_to array<int>"
)


def disarm(text: str) -> str:
    """Make template marks inside a text harmless."""
    return _ARMED.sub(r"\1\2\\", text)


def rearm(text: str) -> str:
    """Undo ``disarm``."""
    return _DISARMED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and the places of the texts that loss falls on."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{disarm(role)}{SAYS}", disarm(text)
        parts += [head, body, END]
        if role == LOSS_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def covered_tokens(token_ends: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last token of each sorted span of characters.

    A token counts if any of its characters lies in the span. Characters
    written as several tokens end where the last of those ends.
    """
    return np.searchsorted(token_ends, spans[:, 0], "right"), np.searchsorted(token_ends, spans[:, 1], "right")


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in MARKS])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each conversation: text, token ids, where each token ends, and the token runs under the loss.

    Turns follow by ``turn`` (equal ones by role and text, null first); a null
    role or text reads as empty. A conversation must fit a task, as the output
    row that it becomes.
    """
    clean = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    )
    whole = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rendered = [render([(t["role"], t["text"]) for t in c]) for c in part.column("turns").to_pylist()]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                ends = [np.fromiter((b for _, b in e.offsets), np.int32, len(e.ids)) for e in encoded]
                loss = [covered_tokens(e, np.array(s, np.int64).reshape(-1, 2)) for e, (_, s) in zip(ends, rendered)]
                yield pa.RecordBatch.from_arrays([
                    part.column("conv_id"), pa.array([text for text, _ in rendered], pa.string()),
                    *(pa.array(x, pa.list_(pa.int32())) for x in (
                        [e.ids for e in encoded], ends, [a for a, _ in loss], [b for _, b in loss])),
                ], names=["conv_id", "formatted", "ids", "token_ends", "loss_from", "loss_to"])

    return whole.mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn
    as found between the marks; ``loss_sha256`` and ``loss_chars`` cover the
    text of the tokens under the loss, with marks armed again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text, ends = r["formatted"], r["token_ends"]
                turns = [(rearm(a), rearm(b)) for a, b in _TURNS.findall(text)]
                loss = "".join(
                    rearm(text[ends[a - 1] : ends[b - 1]]) for a, b in zip(r["loss_from"], r["loss_to"]) if b > a
                )
                rows.append({
                    "conv_id": r["conv_id"], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest(),
                    "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(text),
                })
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.select("conv_id", "formatted", "token_ends", "loss_from", "loss_to").mapInArrow(
        run,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
