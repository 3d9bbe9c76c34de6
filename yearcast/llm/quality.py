"""Quality rules: counts of words, symbols and repeats, and divergence from the language's usual text.

A document passes if it has enough words, does not mostly repeat itself, and its distributions of
character classes and of common words lie near those of its language.  The language references
are means over the corpus's plain prose, every document weighing the same, so they need no outside
data.  What is plain prose is told by fixed shares of letters and common words, so junk does not move the
references, however much of it there is.  Each language is judged by itself: other languages' documents change
nothing, and a language with too little plain prose has no reference and is judged by the counts alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.batches import release, small
from yearcast.llm.shipping import on_workers
from yearcast.llm.words import IS_SPACE, WordHasher, windows

#: Frequent function words of languages, as in running text.  Other languages are judged without them.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are as with be by this from or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "it": "di e il la che in a per un è del non sono una i le con si da come",
    "pt": "de a o que e do da em um para com não uma os no se na por mais as",
    "nl": "de van het een en in is dat op te zijn met voor niet aan er om ook als die",
    "pl": "w i na z do się nie to że jest o od po jak za ale przez są dla jego",
    "ru": "и в не на что с по как это к но из у за от о для так же бы",
    "sv": "och i att det som en på är av för med den till inte har om ett de jag var",
}
N_COMMON = 20
#: Character classes by byte: other, white space, lower case, upper case, digits, prose
#: punctuation, symbols, letters beyond ASCII (their first bytes), and continuation bytes (ignored).
CLASSES = np.zeros(256, np.int64)
for _k, _chars in enumerate((b" \t\n\r\f\v", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:?'\"()-", b"#*$%&|<>!=@^~_+/\\{}[]`"), 1):
    CLASSES[list(_chars)] = _k
CLASSES[128:192], CLASSES[192:] = 8, 7
N_CLASSES = 8
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
PARTS = 1_000_000


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.  A divergence is judged only from its minimum length on."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    min_class_words: int = 50
    max_word_distance: float = 0.3
    min_common_words: int = 100
    #: Plain documents that a language needs for references of its own.
    min_documents: int = 30


def language(name: str | None) -> str:
    """The language of a code such as ``en`` or ``pt-BR``; empty for anything else, so there can't be many."""
    found = re.match(r"\s*([A-Za-z]{2,3})\s*(?:$|[-_])", name or "", re.ASCII)
    return found[1].lower() if found else ""


def _parts(counts: np.ndarray) -> np.ndarray:
    """Shares in millionths; whole numbers, so that their sums don't depend on the order."""
    return counts * PARTS // max(1, int(counts.sum()))


class Measures:
    """The measures of one batch of texts."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.common = {lang: next(self.hasher.words([words.encode()]))[0] for lang, words in COMMON_WORDS.items()}

    def __call__(self, texts: list[str | None], langs: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """For each text: its counts, then its shares of character classes and of common words."""
        data = [(t or "").encode() for t in texts]
        for text, lang, (words, starts, ends) in zip(data, langs, self.hasher.words(data)):
            codes = np.frombuffer(text, np.uint8)
            classes = np.bincount(CLASSES[codes], minlength=9)
            lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else []
            counts = [
                len(words),
                len(codes) - int(classes[1]) - int(classes[8]),
                int(SYMBOL[codes].sum()),
                len(lines) - len(set(lines)),
                self._repeated(words),
            ]
            common = np.zeros(N_COMMON + 1, np.int64)
            if lang in self.common and len(words):
                found = words[:, None] == self.common[lang] if len(words) < 2000 else None
                common[:N_COMMON] = found.sum(0) if found is not None else [(words == w).sum() for w in self.common[lang]]
            common[N_COMMON] = len(words) - common[:N_COMMON].sum()
            yield counts, _parts(classes[:N_CLASSES]), _parts(common)

    @staticmethod
    def _repeated(words: np.ndarray) -> int:
        """Number of words that lie in a three-word window which the text holds at least twice."""
        runs = windows(words, 3)
        if len(runs) < 2:
            return 0
        order = np.argsort(runs)
        same = runs[order][1:] == runs[order][:-1]
        if not same.any():
            return 0
        hit = np.zeros(len(words), bool)
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            hit[twice + k] = True
        return int(hit.sum())


def base_failed(counts: list[int], rules: Rules) -> bool:
    """Too few words, or too many of them in repeated windows."""
    return counts[0] < rules.min_words or 100 * counts[4] > rules.max_repeat_percent * counts[0]


def plain_prose(lang: str, classes: np.ndarray, common: np.ndarray) -> bool:
    """Nine tenths of the characters are letters or white space and, in a language with a word list,
    a tenth of the words are common ones."""
    return int(classes[[1, 2, 3, 7]].sum()) >= 0.9 * PARTS and (lang not in COMMON_WORDS or int(common[:N_COMMON].sum()) >= 0.1 * PARTS)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms; 0 if one is empty."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        halves = [np.where(x > 0, x * np.log2(x / m), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(halves) / 2)))


def language_references(docs: DataFrame, rules: Rules = Rules(), text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Summed shares of character classes and common words for each language, over all its documents
    of plain prose that pass the counting rules.  Languages with too few of them are left out."""
    names = ["n", *(f"h{k}" for k in range(N_CLASSES + N_COMMON + 1))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, sums = Measures(), {}
        for batch in small(batches):
            langs = list(map(language, batch.column(1).to_pylist()))
            for lang, (counts, *shares) in zip(langs, measure(batch.column(0).to_pylist(), langs)):
                if lang and not base_failed(counts, rules) and plain_prose(lang, *shares):
                    sums[lang] = sums.get(lang, 0) + np.concatenate([[1], *shares])
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), *map(pa.array, np.array(list(sums.values())).T)], names=["lang", *names])

    shares = on_workers(docs).select(docs[text_col], docs[lang_col]).mapInArrow(run, "lang string, " + ", ".join(f"{n} long" for n in names))
    rows = shares.groupBy("lang").agg(*(F.sum(n).alias(n) for n in names)).where(F.col("n") >= rules.min_documents).collect()
    return {row[0]: np.array(row[2:], np.int64) for row in rows}


#: What ``quality`` tells of a text, in order.
VERDICT = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(), "kept": pa.bool_(), "class_distance": pa.float64(), "word_distance": pa.float64(),
}


def verdict(text: Column | str, lang: Column | str, references: dict[str, np.ndarray], rules: Rules = Rules()) -> Column:
    """A struct of the measures and the verdict; only that comes back from Python, not the text."""

    def judge(texts: list[str | None], names: list[str | None], measure: Measures) -> Iterator[tuple]:
        langs = list(map(language, names))
        for lang, (counts, classes, common) in zip(langs, measure(texts, langs)):
            usual = references.get(lang)
            far = [0.0, 0.0] if usual is None else [distance(classes, usual[:N_CLASSES]), distance(common, usual[N_CLASSES:])]
            failed = base_failed(counts, rules)
            odd = counts[0] >= rules.min_class_words and far[0] > rules.max_class_distance or counts[0] >= rules.min_common_words and far[1] > rules.max_word_distance
            yield *counts, failed, not failed and not odd, *far

    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        measure = Measures()
        for texts, names in columns:
            found = [row for start in range(0, len(texts), 500) for row in judge(texts[start : start + 500].to_pylist(), names[start : start + 500].to_pylist(), measure)]
            values = zip(*found) if found else [()] * len(VERDICT)
            yield pa.StructArray.from_arrays([pa.array(v, kind) for v, kind in zip(values, VERDICT.values())], names=list(VERDICT))
        release()

    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    return F.arrow_udf(run, "struct<" + ", ".join(f"{name}: {names[kind]}" for name, kind in VERDICT.items()) + ">")(text, lang)


def quality_rules(docs: DataFrame, references: dict[str, np.ndarray], rules: Rules = Rules(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with a struct column ``quality`` in place of its text.

    The struct holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), base_failed and kept
    (boolean), class_distance and word_distance (double).  A null or empty text has
    no words and fails.  A language without references is judged by the counting rules alone.
    Repeated rows are judged alike; a column named ``quality`` is replaced.
    """
    rest = [docs[c] for c in docs.columns if c not in (text_col, "quality")]
    return on_workers(docs).select(*rest, verdict(docs[text_col], docs[lang_col], references, rules).alias("quality"))


def quality_filter(docs: DataFrame, references: dict[str, np.ndarray], rules: Rules = Rules(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    return on_workers(docs).where(verdict(docs[text_col], docs[lang_col], references, rules)["kept"])
