"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The encoder keeps an agenda of adjacent symbol pairs, best score first and then
leftmost, and merges until no pair is a piece. Where no piece has a space after
another character, merges never cross from one word into the next: words are
encoded once and remembered. The sentencepiece library checks the new words of
every Arrow batch and decodes its texts.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece as sp
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shopfloor.llm.storage import carried, value_of

SPACE = "▁"
#: Words remembered by a task, and characters in the longest one remembered.
REMEMBERED, LONGEST = 400_000, 64
#: New words that wait for the library at most.
UNCHECKED = 20_000


class PieceEncoder(dict):
    """Maps a word, with the spaces before it, to its ids as little-endian
    unsigned 32-bit integers."""

    def __init__(self, model_file: str):
        self.library = sp.SentencePieceProcessor(model_file=model_file)
        n = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(n)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
                   for i in range(n)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if self.library.unk_id() in self.bytes or self.library.encode("a  b ") != self.encode_plain("a  b "):
            raise ValueError("the model needs byte pieces and unchanged white space, with a space put in front")
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words = re.compile(r".+" if crossing else r" *[^ ]+| +", re.S)
        #: characters that stand side by side in a piece; no merge joins others
        self.joined = {p[i:i + 2].replace(SPACE, " ") for p in self.ids for i in range(len(p) - 1)}
        self.unchecked: list[tuple[str, bytes]] = []

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a whole text through one agenda."""
        return self.merge(f" {text}") if text else []

    def merge(self, text: str) -> list[int]:
        """Ids of ``text`` as it stands, by the agenda of adjacent pairs."""
        symbols = list(text.replace(" ", SPACE))
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []
        scores = self.scores

        def offer(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            if (score := scores.get(pair)) is not None:
                heapq.heappush(agenda, (-score, left, right, pair))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            after[right] = -2
            if end >= 0:
                before[end] = left
                offer(left, end)
            if before[left] >= 0:
                offer(before[left], left)
        out = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            out += [known] if known is not None else [self.bytes[b] for b in symbol.encode()]
        return out

    def __missing__(self, word: str) -> bytes:
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        if cuts:
            ids = b"".join([self[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])
        else:
            ids = array("I", self.merge(word)).tobytes()
        if word[0] == " " and len(word) > 1:
            self.unchecked.append((word, ids))
        if len(word) <= LONGEST and len(self) < REMEMBERED:  # frequent words come early
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` without begin and end, as bytes."""
        words = self.words.findall(f" {text}".replace(SPACE, " ")) if text else []
        return b"".join(map(self.__getitem__, words))


    def check(self) -> None:
        """Compare the words encoded since the last check with the library,
        which puts a space before each."""
        wanted = self.library.encode([word[1:] for word, _ in self.unchecked], num_threads=1)
        for (word, ids), want in zip(self.unchecked, wanted):
            if array("I", want).tobytes() != ids:
                raise ValueError(f"the library encodes {word!r} differently")
        self.unchecked = []


_encoders: dict[str, PieceEncoder] = {}


def _encoder(model: str) -> PieceEncoder:
    """One encoder for each Python worker."""
    if model not in _encoders:
        _encoders[model] = PieceEncoder(SparkFiles.get(model))
    return _encoders[model]


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Encode every text with begin and end ids, and decode it again.

    Returns ``doc`` (a struct of the columns ``keep``, by default all), ``ids``
    (little-endian unsigned 32-bit integers), ``n_tokens`` and ``decoded``. A null
    or empty text is its begin and end. A word that the sentencepiece library
    encodes differently is an error. The model file is read on the driver and sent
    to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        first, last = (array("I", [i]).tobytes() for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch in batches:
            ids, decoded = [], []
            for text in value_of(batch, text_col):
                ids.append(first + encoder.encode(text.as_py() or "") + last)
                decoded.append(encoder.library.decode(array("I", ids[-1]).tolist()))
                if len(encoder.unchecked) >= UNCHECKED:
                    encoder.check()
            encoder.check()
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(decoded, pa.string())], ["doc", "ids", "n_tokens", "decoded"])
        encoder.clear()  # the worker may go on with other jobs

    rows = carried(docs, text_col, keep)
    return rows.mapInArrow(
        run, f"doc {rows.schema['doc'].dataType.simpleString()}, ids binary, n_tokens long, decoded string")
