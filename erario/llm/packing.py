"""Pack tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, pieces of documents, and attention cost (the sum of
squared piece lengths). Pieces are placed longest first. Among the open sequences with room in all
three, the piece goes to the one that its own demand fits best, by weighted dot product or by
the norm of what would be left.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from operator import not_
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from erario.llm.common import vectorized
from erario.session import ensure_checkpoint_dir, ship_package

END_OF_DOCUMENT = 0
CACHED_WORDS = 1_200_000
ENCODED_TEXTS = 1000
GROUP_PIECES = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how the dimensions count when sequences are compared."""

    tokens: int = 2048
    documents: int | None = None          # default: as many as tokens
    attention: int | None = None          # default: one piece of full length
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    score: str = "norm"                   # or "dot"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


# A special token, the separator, or a capital letter with a combining mark. The mark may join the small
# letter but not the capital, so case can't be dropped first.
_WHOLE = re.compile(rb"<\||\x01|[A-Z][\xcc\xcd]")


class WordEncoder:
    """Token ids of texts, remembered word by word.

    For vocabularies with word-end tokens, which drop white space and case: the ids of a text are those of
    its words in a row, and a run of letters is always encoded by itself. Other vocabularies encode whole texts.
    Ids are little-endian unsigned 32-bit integers.
    """

    SEPARATOR = "\x01"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = getattr(self.tokenizer.model, "end_of_word_suffix", None) == "</w>"
        self.letters = Tokenizer(self.tokenizer.model)      # for runs of small letters, which need no other rule
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. New words of all texts are encoded together, so give many texts at once."""
        raw = [text.encode() for text in texts]
        # Some texts are encoded whole: see _WHOLE.
        split = [None if not self.by_word or _WHOLE.search(t) else t.lower().split() for t in raw]
        new = {w for w in set().union(*filter(None, split)) if w not in self.known}
        if new and len(self.known) > CACHED_WORDS:
            self.known, new = {}, set().union(*filter(None, split))
        self._learn(new)
        return [self._ids([text], self.tokenizer).tobytes() if words is None else b"".join(map(self.known.__getitem__, words))
                for text, words in zip(texts, split, strict=True)]

    @staticmethod
    def _ids(texts: list[str], tokenizer: Tokenizer) -> np.ndarray:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(f.ids, "<u4") for f in found])

    def _learn(self, words: set[bytes]) -> None:
        # A full stop or comma after a letter or digit is a token of its own.
        stems = {w: w[:-1] for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalnum()}
        new = [w for w in {*(words - stems.keys()), *stems.values(), b".", b","} if w not in self.known]
        text = [w.decode() for w in new]
        simple = [t.isalpha() and (t.isascii() or t == t.lower() and is_normalized("NFC", t)) for t in text]
        plain, other = list(compress(new, simple)), list(compress(new, map(not_, simple)))
        if plain:
            ids = self._ids([" ".join(compress(text, simple))], self.letters)
            self._remember(plain, ids, np.flatnonzero(self._word_ends[ids]) + 1, 0)
        if other:
            mark = f" {self.SEPARATOR} "
            ids = self._ids([mark.join(w.decode() for w in other) + mark], self.tokenizer)
            self._remember(other, ids, np.flatnonzero(ids == self._separator_id) + 1, 1)
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[-1:]]

    def _remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, marks: int) -> None:
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = raw[start:end - 4 * marks]
            start = end

    @cached_property
    def _word_ends(self) -> np.ndarray:
        """Whether each id ends a word."""
        ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, number in self.tokenizer.get_vocab().items():
            ends[number] = token.endswith("</w>")
        return ends

    @cached_property
    def _separator_id(self) -> int:
        return self._ids([self.SEPARATOR], self.tokenizer)[0]


def cut_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
               length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked, ``ids``.

    A document is its text's token ids and an end mark (id 0). Only those longer than ``length``
    are cut. ``vocabulary`` is the path of a tokenizer file that the driver can read; its content
    (a few MB) travels with the tasks.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # A Python worker keeps a broadcast value from task to task, and with it the words learned so far.
        kept = shared.value
        encoder = kept.get("encoder") or WordEncoder(kept["definition"])
        kept["encoder"] = encoder
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            texts, rows = [value or "" for value in batch], []
            for ids in (ids + end for at in range(0, len(texts), ENCODED_TEXTS) for ids in encoder.encode(texts[at:at + ENCODED_TEXTS])):
                pieces = [ids[at:at + 4 * length] for at in range(0, len(ids), 4 * length)]
                rows.append([{"piece": k, "start": k * length, "length": len(p) // 4, "ids_crc32": zlib.crc32(p),
                              **({"ids": np.frombuffer(p, "<u4").astype("int32").tolist()} if keep_ids else {})}
                             for k, p in enumerate(pieces)])
            yield pd.Series(rows)

    fields = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + ", ids: array<int>" * keep_ids
    pieces = vectorized(cut, f"array<struct<{fields}>>")(F.col(text))
    return docs.select(F.col(doc_id), F.explode(pieces).alias("p")).select(doc_id, "p.*")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and token offset of each piece.

    Longest pieces first; ties in input order. Open sequences with equal room are interchangeable, so they are
    kept as counted groups: the work for a piece grows with the number of different rooms, not of sequences.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    if len(lengths) and (lengths.max() > limits[0] or lengths.max() ** 2 > limits[2]):
        raise ValueError("a piece is larger than an empty sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms = np.zeros((64, 3))
    members: list[list[int]] = []
    slot: dict[tuple[int, int, int], int] = {}
    free: list[int] = []
    opened = 0
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        need = np.array([size, 1, size * size], float)
        live = rooms[:len(members)]
        fits = np.flatnonzero((live >= need).all(axis=1))
        if len(fits):
            left = (live[fits] - need) / limits
            if capacity.score == "dot":
                best = fits[np.argmax(((live[fits] / limits) * (need / limits)) @ -weights)]
            else:
                best = fits[np.argmin((left * left) @ weights)]
            room, at = rooms[best].copy(), members[best].pop()
            if not members[best]:
                del slot[tuple(int(x) for x in room)]
                rooms[best] = -1
                free.append(best)
        else:
            room, at = limits.copy(), opened
            opened += 1
        sequence[k], offset[k] = at, limits[0] - room[0]
        room -= need
        if room.min() > 0:
            key = tuple(int(x) for x in room)
            if key not in slot:
                if free:
                    slot[key] = free.pop()
                else:
                    slot[key] = len(members)
                    members.append([])
                    if len(members) > len(rooms):
                        rooms = np.concatenate([rooms, np.zeros_like(rooms)])
                rooms[slot[key]] = room
            members[slot[key]].append(at)
    return sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: Capacity = Capacity(), keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document: ``cut_pieces`` plus ``sequence_id`` and ``offset``.

    Pieces are dealt at random into groups of about 20,000, each packed by one task; a group leaves only
    its last few sequences unfilled, so the loss does not grow with the corpus. Offsets leave no gaps. A null or empty
    text is its end mark alone. Repeated rows are packed once each. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package()
    pieces = cut_pieces(docs, vocabulary, doc_id, text, capacity.tokens, keep_ids).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([doc_id, "piece"], kind="stable", ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * groups + group["_group"], offset=offset).drop(columns="_group")

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    # By row number, so that repeated rows spread too. It is stable, as the pieces are read from the checkpoint.
    dealt: Column = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("_group", dealt).groupBy("_group").applyInPandas(place, schema)
