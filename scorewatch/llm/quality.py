"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one ratio of a text (symbols, stop words, lines, letters).
``quality_rules`` turns the table into a single ``select`` of built-in
functions, so the scan, the measures and the verdict run in one stage without
a shuffle, whatever the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r" \t-\r"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have he in is it not of on or that the this to was with you "
    "als auch auf das dem den der des die ein eine einen für ich im ist mit nicht sich sie sind und von zu "
    "au avec ce dans de des du elle en est et il la le les ne pas par plus pour que qui sur un une "
    "al como con del el en es esta la las lo los no para por que se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text when ``low <= measure <= high``; ``measure`` names a key of ``MEASURES``."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


MEASURES = {
    "chars_per_word": lambda c: c["word_chars"] / c["n_words"],
    "symbols_per_word": lambda c: c["n_symbols"] / c["n_words"],
    "exclamations_per_word": lambda c: c["n_exclamations"] / c["n_words"],
    "stop_word_share": lambda c: c["n_stop_words"] / c["n_words"],
    "duplicate_line_share": lambda c: c["n_dup_lines"] / c["n_lines"],
}

RULES = (
    Rule("chars_per_word", 2.0, 16.0),
    Rule("symbols_per_word", high=0.25),
    Rule("exclamations_per_word", high=0.25),
    Rule("stop_word_share", low=0.06),
    Rule("duplicate_line_share", high=0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _bare_length(text: Column) -> Column:
    """Code points that aren't white space; most white space is the plain blank, which goes first."""
    return F.length(F.regexp_replace(F.replace(text, F.lit(" "), F.lit("")), f"[{SPACE}]+", "")).cast("long")


def _repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array.

    Windows are sorted by hash, so equal ones become neighbours: n log n for
    any length. The covered words are the union of the repeated positions.
    """

    def repeated(s: Column) -> Column:
        last = F.size(s) - 1
        same = lambda i, j: F.get(s, i)["h"] == F.get(s, j)["h"]
        at = F.transform(
            F.sequence(F.lit(0), last),
            lambda k: F.when(F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)), F.get(s, k)["i"]),
        )
        return F.array_compact(at)

    def covered(p: Column) -> Column:
        step = lambda n: F.transform(p, lambda i: i + n)
        return F.size(F.array_union(F.array_union(p, step(1)), step(2)))

    def among(h: Column) -> Column:
        rows = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        # Most short texts repeat nothing, which the hash set shows without a sort.
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            _let(_let(F.sort_array(rows), repeated), covered)
        )

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - 3)
        return _let(F.transform(at, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))), among)

    return _let(words, lambda w: F.when(F.size(w) > 3, windows(w)).otherwise(0)).cast("long")


def quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every text; all columns of ``docs`` stay, the measures and verdicts are added.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines, n_exclamations, n_stop_words (long), failed_rules (names of the
    broken rules), base_failed and kept (boolean). A column of ``docs`` with
    one of these names is replaced. A null or empty text has no words: all
    counts are 0, no rule is tried, ``base_failed`` is true and it isn't kept.
    ``base_failed`` marks under 50 words or over half of them in repeated
    three-word windows. Repeated rows are judged alike, an empty table gives
    an empty result.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(t, F.lit(SPACE_CHARS))
    words = F.when(F.length(bare) > 0, F.split(bare, f"[{SPACE}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE_CHARS))) > 0)
    counts = {
        "n_words": lambda w, x: F.size(w).cast("long"),
        "word_chars": lambda w, x: _bare_length(t),
        "n_symbols": lambda w, x: F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_exclamations": lambda w, x: (F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))).cast("long"),
        "n_stop_words": lambda w, x: F.size(F.filter(w, lambda v: F.lower(v).isin(STOP_WORDS))).cast("long"),
        "n_lines": lambda w, x: F.size(x).cast("long"),
        "n_dup_lines": lambda w, x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": lambda w, x: _repeated_window_words(w),
    }
    measured = _let(
        F.struct(words.alias("w"), lines.alias("x")),
        lambda s: F.struct(*(f(s["w"], s["x"]).alias(k) for k, f in counts.items())),
    )

    def judged(c: Column) -> Column:
        base = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        broken = F.array_compact(
            F.array(
                *(
                    F.when((c["n_words"] > 0) & ~MEASURES[r.measure](c).between(r.low, r.high), F.lit(r.measure))
                    for r in rules
                ),
                F.lit(None).cast("string"),
            )
        )
        return F.struct(
            *(c[k].alias(k) for k in counts),
            broken.alias("failed_rules"),
            base.alias("base_failed"),
            (~base & (F.size(broken) == 0)).alias("kept"),
        )

    added = [*counts, "failed_rules", "base_failed", "kept"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    out = docs.select(*rest, _let(measured, judged).alias("__judged"))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns if c not in added), "__judged.*")
