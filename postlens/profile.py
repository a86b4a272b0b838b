"""The analysis profile: alphabet, word lists and blend weights used by every stage.

A profile is configuration, not data: it is built once from the ``lexicon`` table
(about a hundred rows) and travels inside the query plan as literal sets and maps, so
lookups against it are plain ``InSet`` / map expressions that stay in generated code.
The lemma table, which can hold millions of forms, is *not* part of the profile; it is
joined as a DataFrame (see ``postlens.operators.tokens.lemmatize``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Letters kept by the default cleaning step: the Russian alphabet.
RUSSIAN_LETTERS = "а-яё"
# Letters kept by the wide profile: Latin, Latin-1 letters and the Russian alphabet.
WIDE_LETTERS = "a-zß-öø-ÿа-яё"

# Lexicon kinds, as stored in the ``kind`` column of the lexicon table.
LEXICON_KINDS = (
    "negator",
    "stopword",
    "emoji_pos",
    "emoji_neg",
    "slang_pos",
    "slang_neg",
    "profanity",
    "brand",
    "sarcasm",
    "topic",
    "boost_pos",
    "boost_neg",
)

# Refuse lexicons larger than this: the profile is embedded in every task's plan.
MAX_LEXICON_ROWS = 50_000


@dataclass(frozen=True)
class Profile:
    """Everything the text and scoring stages need besides the data and the lemma table.

    ``letters`` is the body of a regex character class (``"а-яё"``); cleaning keeps those
    letters, ``#`` and the plain space, and a token is ``#`` or a maximal run of letters.
    Word lists are compared exactly with the lower-cased surface form (brands, negators,
    stop words) or with the final lemma (slang, profanity, topic keywords).
    """

    letters: str = RUSSIAN_LETTERS
    negators: tuple[str, ...] = ()
    stopwords: tuple[str, ...] = ()
    emoji_pos: tuple[str, ...] = ()
    emoji_neg: tuple[str, ...] = ()
    slang_pos: tuple[str, ...] = ()
    slang_neg: tuple[str, ...] = ()
    profanity: tuple[str, ...] = ()
    sarcasm: tuple[str, ...] = ()
    brands: tuple[tuple[str, str], ...] = ()
    topics: tuple[str, ...] = ()
    topic_terms: tuple[tuple[str, str], ...] = ()
    boost_pos: tuple[str, ...] = ()
    boost_neg: tuple[str, ...] = ()
    min_token_length: int = 3
    alpha: float = 0.8
    beta: float = 0.2

    # ------------------------------------------------------------------ patterns
    @property
    def clean_pattern(self) -> str:
        """Characters replaced by a space during cleaning."""
        return f"[^{self.letters}# ]"

    @property
    def token_pattern(self) -> str:
        """A token: a lone ``#`` or a maximal run of profile letters."""
        return f"#|[{self.letters}]+"

    def with_letters(self, letters: str) -> "Profile":
        return replace(self, letters=letters)

    def with_weights(self, alpha: float, beta: float) -> "Profile":
        return replace(self, alpha=alpha, beta=beta)

    # ------------------------------------------------------------------ lookups
    def brand_map(self) -> dict[str, str]:
        return dict(self.brands)

    # ------------------------------------------------------------------ builders
    @classmethod
    def from_rows(cls, rows, letters: str = RUSSIAN_LETTERS, **overrides) -> "Profile":
        """Build a profile from ``(kind, term, value, ord)`` tuples.

        Entries are sets: repeats collapse.  A brand alias with several canonical names
        keeps the smallest one, and topics are ordered by their smallest ``ord`` and then
        by name, so a conflicting lexicon still gives one deterministic profile
        (``validate_profile`` reports such entries).
        """
        lists: dict[str, list[str]] = {k: [] for k in LEXICON_KINDS}
        brands: dict[str, str] = {}
        topic_ord: dict[str, int] = {}
        topic_terms: list[tuple[str, str]] = []
        unknown = set()
        for kind, term, value, order in rows:
            if kind is None or term is None:
                continue
            if kind == "brand":
                if value is not None and (term not in brands or value < brands[term]):
                    brands[term] = value
            elif kind == "topic":
                if value is None:
                    continue
                big = 1 << 30
                topic_ord[value] = min(topic_ord.get(value, big), order if order is not None else big)
                if (term, value) not in topic_terms:
                    topic_terms.append((term, value))
            elif kind in lists:
                if term not in lists[kind]:
                    lists[kind].append(term)
            else:
                unknown.add(kind)
        if unknown:
            log.warning("lexicon kinds ignored: %s", sorted(unknown))
        topics = tuple(sorted(topic_ord, key=lambda t: (topic_ord[t], t)))
        return cls(
            letters=letters,
            negators=tuple(sorted(lists["negator"])),
            stopwords=tuple(sorted(lists["stopword"])),
            emoji_pos=tuple(sorted(lists["emoji_pos"])),
            emoji_neg=tuple(sorted(lists["emoji_neg"])),
            slang_pos=tuple(sorted(lists["slang_pos"])),
            slang_neg=tuple(sorted(lists["slang_neg"])),
            profanity=tuple(sorted(lists["profanity"])),
            sarcasm=tuple(sorted(lists["sarcasm"])),
            brands=tuple(sorted(brands.items())),
            topics=topics,
            topic_terms=tuple(sorted(topic_terms)),
            boost_pos=tuple(sorted(lists["boost_pos"])),
            boost_neg=tuple(sorted(lists["boost_neg"])),
            **overrides,
        )

    @classmethod
    def from_lexicon(cls, lexicon: DataFrame, letters: str = RUSSIAN_LETTERS, **overrides) -> "Profile":
        """Build a profile from a lexicon DataFrame ``(kind, term, value, ord)``.

        The lexicon is configuration of bounded size; it is checked against
        ``MAX_LEXICON_ROWS`` before it is brought to the driver.
        """
        bounded = lexicon.select("kind", "term", "value", "ord").limit(MAX_LEXICON_ROWS + 1)
        rows = [tuple(r) for r in bounded.collect()]
        if len(rows) > MAX_LEXICON_ROWS:
            raise ValueError(f"lexicon has more than {MAX_LEXICON_ROWS} rows; it is not a profile")
        return cls.from_rows(rows, letters=letters, **overrides)
