"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps each word to a grammar symbol and each insult to a weight. A clause's weight is the
sum of its abusive terms' weights, each scaled by context. A text's *evidence* is the total weight
of its distinct clauses, where 1 corresponds to a score of 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from opsight.llm import transducers as grammar
from opsight.llm.columns import valid_text
from opsight.llm.frames import with_computed_columns

THRESHOLD = 0.7
STEM_LENGTHS = range(4, 9)

# Function words by grammar symbol: English, plus the most common German, French and Spanish ones.
_WORDS = {
    grammar.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture",
    grammar.INTENT: "go going gonna i'll must shall should wanna want we'll will",
    grammar.PERSON: """he he's her him she she's them they they're you you're your yourself
        yourselves dich du eres toi tu tú vous""",
    grammar.LINK: """a all am an are be being bunch is just of piece to was were bist ein eine un
        une""",
    grammar.EMPHASIS: "absolute bloody complete damn fucking really so such total utter very",
    grammar.NOT: """ain't aren't can't didn't doesn't don't isn't never not shouldn't wasn't weren't
        won't wouldn't jamais kein keine nicht nunca pas""",
    grammar.SAY: """alleged called claimed claims quoted reported said says shouted testified told
        wrote yelled dijo dit sagte""",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.STOP: ". ! ? ; but",
}
# Common English insults. Without a target, two are needed to classify a text as toxic.
_INSULTS = """asshole bastard bitch coward cretin dumb dumbass fool idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid ugly useless vermin worthless"""
INSULT_WEIGHT = 0.65

_TOKEN = re.compile(r"""\w+(?:'\w+)?|[.!?;"“”„«»]""")
_SCORES_SCHEMA = "score double, clauses array<struct<clause: string, weight: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Weights for insult terms, each a whole word or a stem such as `idio*`.

    A word's weight is the sum over its matching terms. `steepness` scales evidence to log odds, and
    `background` is the baseline evidence per character expected in non-toxic text.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_INSULTS.split(), INSULT_WEIGHT)
    )
    steepness: float = 4.0
    background: float = 0.0


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), *, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1), the matched `clauses` with their weights, and `predicted` (0 or 1).

    Reads only the `text` column, without truncation. Null or empty text gets no clauses and the
    minimum score. Rows are scored independently, so no shuffle is needed.
    """
    scored_df = with_computed_columns(
        docs, valid_text(), _SCORES_SCHEMA, lambda: ClauseMatcher(lexicon).score
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    scored_df = score_toxicity(wrapped_df, lexicon, threshold=threshold)
    return scored_df.filter("predicted = 0").select("row.*")


def tokens(text: str) -> list[str]:
    """Tokenize text into lowercase words, clause-ending punctuation and quotation marks."""
    return _TOKEN.findall(text.lower().replace("’", "'"))


def terms(word: str) -> list[str]:
    """Return the lexicon lookup keys for a word: the word itself and its wildcard stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


class ClauseMatcher:
    """Runs the grammar over lines that contain an insult or a harm keyword."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._arcs = grammar.abuse_grammar().table()
        self._symbols = {
            word: symbol for symbol, words in _WORDS.items() for word in words.split()
        }
        self._cues = ahocorasick.Automaton()
        for keyword in [*lexicon.insults, *_WORDS[grammar.HARM].split()]:
            self._cues.add_word(keyword.rstrip("*").partition("'")[0], keyword)
        self._cues.make_automaton()
        self._entry = lru_cache(2**17)(self._look_up)

    def abuses(self, text: str) -> dict[str, list[tuple[str, float]]]:
        """Map each distinct matched clause to the (word, weight) pairs of its abusive terms."""
        lines = (
            line for line in text.lower().splitlines() if any(self._cues.iter(line))
        )
        return dict(clause for line in lines for clause in self._clauses(tokens(line)))

    def score(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[str, float]]]]:
        """Return each text's score and its matched clauses with their weights."""
        strings = texts.to_pylist()
        clauses = [
            [
                (clause, sum(weight for _, weight in matches))
                for clause, matches in matches_by_clause.items()
            ]
            for matches_by_clause in map(self.abuses, strings)
        ]
        evidence = np.array(
            [sum(weight for _, weight in text_clauses) for text_clauses in clauses],
            float,
        )
        baseline = self._lexicon.background * np.array(list(map(len, strings)))
        log_odds = self._lexicon.steepness * (np.maximum(evidence - baseline, 0) - 1)
        return 1 / (1 + np.exp(-log_odds)), clauses

    def _look_up(self, word: str) -> tuple[int, float]:
        if word in self._symbols:
            return self._symbols[word], 1.0
        weight = sum(self._lexicon.insults.get(term, 0.0) for term in terms(word))
        return grammar.INSULT if weight > 0 else grammar.OTHER, weight

    def _entries(self, words: list[str]) -> list[tuple[int, float]]:
        """Look up each word's symbol and weight.

        An unmatched quotation mark is ignored; otherwise everything after it would count as quoted.
        """
        entries = list(map(self._entry, words))
        if entries.count(quote_entry := self._entry('"')) % 2:
            entries[-1 - entries[::-1].index(quote_entry)] = grammar.LINK, 1.0
        return entries

    def _clauses(
        self, words: list[str]
    ) -> Iterator[tuple[str, list[tuple[str, float]]]]:
        state, start, matches = 0, 0, []
        for position, (symbol, word_weight) in enumerate(self._entries([*words, "."])):
            state, arc_weight = self._arcs[state][symbol]
            if arc_weight:
                matches.append((words[position], arc_weight * word_weight))
            if symbol == grammar.STOP:
                if matches:
                    yield " ".join(words[start:position]), matches
                start, matches = position + 1, []
