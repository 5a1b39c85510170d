"""Language identification with bit-sliced Bloom filters of byte n-grams.

One array holds the Bloom filters of all languages, a bit per language in each
cell, so a lookup returns at once every language that has the n-gram. A text
is given to the language with most hits after the filter's expected false hits
are taken off.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm import grams

UNKNOWN = "und"
LANGUAGE_ROWS = 5_000  # labelled texts of each language used for fitting, at most on average
OWN_SHARE = 0.3  # a language has an n-gram if its rate is at least this part of the highest rate
FALSE_HITS = 0.01  # chance that an n-gram hits a language that lacks it, at most; sets the filters' size
WORD = 64  # languages whose bits share an array


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    cells: np.ndarray  # uint64 arrays, one for every 64 languages, with a bit for each
    false_hits: np.ndarray  # chance that a foreign n-gram hits, per language
    commonest: int  # index of the language with most fitted text


def _letters_only() -> np.ndarray:
    """Bytes of letters stay, all others become a blank."""
    table = np.full(256, 32, np.uint32)
    table[97:123] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters_only()


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of the lower-cased letters with a blank around each text, and the index of each one's text."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, at = grams.text_bytes(pc.binary_join_element_wise(blank, lower, blank, nothing))
    x = _LETTERS[data]
    if len(x) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    keep = (row[:-3] == row[3:]) & ((x[1:-2] != 32) | (x[2:-1] != 32))
    return gram[keep], row[:-3][keep]


def _places(gram: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    h = grams.mix(gram.astype(np.uint64) + np.uint64(1))
    return h & np.uint64(cells - 1), h >> np.uint64(32) & np.uint64(cells - 1)


def sample(labelled: DataFrame, text: str, language: str, order: str) -> DataFrame:
    """All rows of a language with up to ``LANGUAGE_ROWS``, and about as many of a larger one, by the hash of ``order``."""
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = rows.groupBy(F.col(language).alias("__language")).agg(F.count("*").alias("__size"))
    place = F.pmod(F.xxhash64(order), F.lit(1 << 53)) / float(1 << 53)
    known = rows.join(F.broadcast(sizes), F.col(language) == F.col("__language"))
    return known.where(place * F.col("__size") < LANGUAGE_ROWS).select(labelled.columns)


def fit(labelled: DataFrame, text: str, language: str, key: str) -> LanguageFilter:
    """Learn the languages of ``labelled``; rows without text or language teach nothing.

    Of a language with more than ``LANGUAGE_ROWS`` rows a sample by the hash of
    ``key`` is used, so rare languages are learned from all they have. Spark
    counts the n-grams and fills the filters; the driver gets only these.
    """
    rows = sample(labelled, text, language, key).select(
        F.col(language).cast("string").alias("lang"), F.col(text).alias("text")
    )

    def count(batches):
        for b in batches:
            langs = b.column(0).dictionary_encode()
            names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for first, part in grams.runs(b.column(1)):
                gram, row = text_grams(part)
                both, n = np.unique(code[row + first].astype(np.uint64) << np.uint64(32) | gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([names[i] for i in (both >> np.uint64(32)).tolist()], pa.string()),
                        pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                        pa.array(n.astype(np.int64)),
                    ],
                    names=["lang", "gram", "n"],
                )

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    sizes = dict(counts.groupBy("lang").agg(F.sum("n")).orderBy("lang").collect())
    languages = tuple(sizes)
    if not languages:
        return LanguageFilter((), np.zeros((0, 1), np.uint64), np.zeros(0), -1)
    numbers = counts.sparkSession.createDataFrame(list(enumerate(sizes.items())), "number int, size struct<lang: string, n: long>")
    numbers = F.broadcast(numbers.select("number", "size.lang", F.col("size.n").alias("size")))  # a row for each language
    rated = counts.join(numbers, "lang")
    # Less the count's standard error, so that a chance find in a small language takes no n-gram from others.
    highest = rated.groupBy("gram").agg(F.max((F.col("n") - F.sqrt("n")) / F.col("size")).alias("highest"))
    own = rated.join(highest, "gram").where(F.col("n") / F.col("size") >= OWN_SHARE * F.col("highest")).select("number", "gram")
    own = own.persist()
    most = own.groupBy("number").count().agg(F.max("count")).first()[0]
    cells = 1 << math.ceil(math.log2(-2 * most / math.log(1 - math.sqrt(FALSE_HITS))))

    def place(batches):
        for b in batches:
            number = b.column(0).to_numpy()
            at = np.concatenate(_places(b.column(1).to_numpy(), cells)).astype(np.int64)
            bit = (np.uint64(1) << (number % WORD).astype(np.uint64)).view(np.int64)
            columns = [np.tile(number // WORD, 2).astype(np.int32), at, np.tile(bit, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "cell", "bits"])

    filled = own.mapInArrow(place, "word int, cell long, bits long").groupBy("word", "cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    own.unpersist()
    counts.unpersist()
    filters = np.zeros((-(-len(languages) // WORD), cells), np.uint64)
    filters[filled["word"], filled["cell"]] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    share = [float(np.mean(_bit(filters, k))) for k in range(len(languages))]
    return LanguageFilter(languages, filters, np.array(share) ** 2, int(np.argmax(list(sizes.values()))))


def _bit(words: np.ndarray, language: int) -> np.ndarray:
    return words[language // WORD] >> np.uint64(language % WORD) & np.uint64(1)


def predict(docs: DataFrame, model: LanguageFilter, text: str, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and a score from 0 to 1, from the whole text alone.

    The score is the winner's part of all languages' hits. A text that is null
    or has no letter is ``und`` with score 0; letters that no language knows go
    to the commonest language, also with score 0. All columns of ``docs`` stay;
    columns named ``lang`` or ``score``, in any case, are replaced. Equal hits go to the
    first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))
    keep = [c for c in docs.columns if c.lower() not in (lang.lower(), score.lower())]
    rest = docs.select(*(F.col(f"`{c}`") for c in keep))
    schema = rest.withColumns({lang: F.lit("").cast("string"), score: F.lit(0.0)}).schema
    at = keep.index(text)

    def work(batches):
        m = LanguageFilter(*shared.value)
        for b in batches:
            hits = [_hits(part, m) for _, part in grams.runs(b.column(at))]
            hits = np.concatenate([np.zeros((0, len(m.languages))), *hits])
            total = hits.sum(1)
            found = total > 0
            best = np.where(found, hits.argmax(1) if len(m.languages) else -1, m.commonest)
            letters = pc.fill_null(pc.match_substring_regex(b.column(at), r"\p{L}"), False).to_numpy(False)
            best[~letters] = -1
            names = [m.languages[i] if i >= 0 else UNKNOWN for i in best.tolist()]
            top = hits.max(1, initial=0.0)
            scores = np.where(found & letters, top / np.where(found, total, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*b.schema.names, lang, score]
            )

    return rest.mapInArrow(work, schema)


def _hits(texts: pa.Array, m: LanguageFilter) -> np.ndarray:
    """Per text and language, the share of n-grams found beyond the expected false hits."""
    gram, row = text_grams(texts)
    a, b = _places(gram, m.cells.shape[1])
    masks = [word[a] & word[b] for word in m.cells]
    n = np.bincount(row, minlength=len(texts))
    found = [np.bincount(row, _bit(masks, k).astype(float), len(texts)) for k in range(len(m.languages))]
    share = np.array(found).reshape(len(m.languages), len(texts)).T / np.maximum(n, 1)[:, None]
    return np.maximum(0.0, (share - m.false_hits) / (1 - m.false_hits))


def held_out(key: str) -> Column:
    """True for the third of the rows that fitting must not see: CRC-32 of the key's text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))
