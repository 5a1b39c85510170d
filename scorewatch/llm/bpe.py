"""BPE encoding and decoding with forced boundaries.

Two bytes that are neighbours in no vocabulary token can never end up in one
token, so a word may be cut between them before any merge is tried. All cuts
of a text are found at once from its bytes. The fragments are short, and are
encoded on their own; their ids are put end to end.

Works with vocabulary files of the ``tokenizers`` library that split a text
into words, mark word ends with a suffix, have no decoder and can reach each
token by its merges, such as ``word_bpe_49k.json``.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROWS = 256  # texts whose ids are held as Python objects at a time

VOCABULARY = "word_bpe_49k.json"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file.

    A line feed stands for the end of a word, and a blank for a cut: no word
    holds either of them.
    """

    def __init__(self, spec: str):
        import tiktoken

        tok = json.loads(spec)
        model = tok["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special: dict[str, int] = {t["content"]: t["id"] for t in tok["added_tokens"]}
        split = next(p["pattern"]["Regex"] for p in tok["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        letters = {c: b for b, c in _byte_letters().items()}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        single = [*letters, *(c + suffix for c in letters if c + suffix in vocab)]
        ranks: dict[bytes, int] = {}
        self._apart = np.ones((256, 256), bool)
        self._names: list[str] = []
        for token in dict.fromkeys([*single, *merged]):
            bare = bytes(letters[c] for c in token.removesuffix(suffix))
            if len(token) > 1 and (b"\n" in bare or b" " in bare):
                continue
            ranks[bare + b"\n" * token.endswith(suffix)] = len(ranks)
            self._names.append(token)
            self._apart[list(bare[:-1]), list(bare[1:])] = False
        # Characters stay whole, and the mark of a word's end stays with its last byte.
        self._apart[:, [*range(128, 192), 10, 32]] = False
        self._apart[32] = False
        self._merger = tiktoken.Encoding("fragments", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self._places = {s: len(ranks) + k for k, s in enumerate(self.special)}
        self._names += self.special
        self._ids = [self.special[t] if t in self.special else vocab.get(t, -1) for t in self._names]
        self._numbers = list(map(str, self._ids))

    def fragments(self, text: str) -> str:
        """The words of a text, cut at every pair of neighbours that no token holds."""
        words = self._words.findall(text)
        if not words:
            return ""
        data = np.frombuffer(("\n ".join(words) + "\n").encode(), np.uint8)
        cuts = np.flatnonzero(self._apart[data[:-1], data[1:]]) + 1
        return np.insert(data, cuts, 32).tobytes().decode()

    def _encoded(self, text: str) -> list[int]:
        """Places of the tokens in ``_names``."""
        out: list[int] = []
        for part in self._specials.split(text) if "<|" in text else [text]:
            if part in self._places:
                out.append(self._places[part])
                continue
            if not part.isascii():
                # Capital sigma has one small form here, wherever it stands in a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            out += self._merger.encode_ordinary(self.fragments(part.lower()))
        return out

    def encode(self, text: str) -> list[int]:
        return list(map(self._ids.__getitem__, self._encoded(text)))

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by a blank, as the vocabulary has no decoder of its own."""
        names = dict(zip(self._ids, self._names, strict=True))
        return " ".join([names[i] for i in ids])

    def written(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids in decimal, and the text that decoding them gives; both joined by a blank."""
        found = self._encoded(text)
        return len(found), *(" ".join(map(x.__getitem__, found)) for x in (self._numbers, self._names))


DIGESTS = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def _run(df: DataFrame, key: str, text: str, vocabulary: str, fields: T.StructType, make) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([df.schema[key], *fields])

    def work(batches):
        bpe = WordBpe(spec.value)
        for b in (x.slice(i, ROWS) for x in batches for i in range(0, x.num_rows, ROWS)):
            rows = [make(bpe, t or "") for t in (x.as_py() for x in b.column(1))]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], names=names)

    names = schema.names
    arrow = {"long": pa.int64(), "string": pa.string(), "integer": pa.int32()}
    kinds = [pa.list_(pa.int32()) if f.dataType.typeName() == "array" else arrow[f.dataType.typeName()] for f in fields]
    return df.select(df[key], df[text]).mapInArrow(work, schema)


def encode(df: DataFrame, key: str, text: str, vocabulary: str) -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row; a null or empty text has no ids.

    Repeated rows are encoded alike, an empty table gives an empty one, and
    other columns of ``df`` are left out, whatever their names.
    """
    ids = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return _run(df, key, text, vocabulary, ids, lambda bpe, t: (bpe.encode(t),))


def token_digests(df: DataFrame, key: str, text: str, vocabulary: str) -> DataFrame:
    """``key``, n_tokens, and SHA-256 of the ids and of the decoded text; nulls and empty texts have no tokens.

    The digests stand for the ids in decimal, joined by one blank, and for the
    text that decoding them gives.
    """

    def digests(bpe: WordBpe, t: str):
        n, *texts = bpe.written(t)
        return n, *(hashlib.sha256(x.encode()).hexdigest() for x in texts)

    return _run(df, key, text, vocabulary, DIGESTS, digests)
