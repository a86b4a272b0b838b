"""The annotation rules in plain Python, one small function for each; the Spark jobs are compared
with them over whole stored tables."""

import re

import pandas as pd

MARKERS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#NA"}
URL = re.compile(r"http\S+|www\S+")
LAUGH = re.compile(r"\b(а?х[ае]?){2,}|(х[ае]){2,}|хи{2,}", re.I)
ELONG = re.compile(r"(.)\1{2,}")

# When a whole post has a tag, from its lower-cased text and the word lists.
POST_RULES = {
    "TAG_EMO_POS": lambda text, lists: one_character(text, lists["emoji_pos"]),
    "TAG_EMO_NEG": lambda text, lists: one_character(text, lists["emoji_neg"]),
    "TAG_SARCASM": lambda text, lists: "!" in text and any(map(text.__contains__, lists["sarcasm"])),
    "TAG_EXCLAM_STRONG": lambda text, lists: text.count("!!") > 0,
    "TAG_QUESTION_STRONG": lambda text, lists: text.count("??") > 0,
    "TAG_LAUGHTER": lambda text, lists: LAUGH.search(text) is not None,
}


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def lexicon_sets(lex):
    """For every kind of word list, its terms with their values."""
    kinds = {kind: {} for kind in ("emoji_pos", "emoji_neg", "sarcasm", "negator", "brand", "stopword", "slang_pos", "slang_neg", "profanity", "topic")}
    for kind, rows in lex.groupby("kind"):
        kinds[kind] = {term: {v for v in values if v is not None} for term, values in rows.groupby("term")["value"]}
    return kinds


def combined(title, body):
    return " ".join("" if part is None or part in MARKERS else part for part in (title, body))


def one_character(text, terms):
    return any(len(term) == 1 and term in text for term in terms)


def token_table(text, letters):
    """One row per token of the cleaned text."""
    cleaned = URL.sub(" ", text.lower())
    words = re.findall(f"#|[{letters}]+", re.sub(r"[^\S ]", " ", cleaned))
    return pd.DataFrame({"word": pd.Series(words, dtype=object)})


def negated_by_previous(words, negators):
    return words.shift().isin(list(negators)) & (words != "#")


def negated_by_parse(words, heads):
    return words.index.isin(list(heads)) & (words != "#")


def brand_of(word, lists):
    return min(lists["brand"].get(word, ()), default=None)


def is_content(word, lists):
    return word != "#" and brand_of(word, lists) is None and word not in lists["stopword"] and len(word) > 2


def final_lemma(word, negated, lemmas):
    plain = ELONG.sub(r"\1", word)
    return ("NEG_" if negated else "") + lemmas.get(plain, plain)


def token_tags(word, lemma, lists):
    """Tags of one token; ``lemma`` is None unless it is a content word."""
    if word == "#":
        return ["TAG_HASHTAG"]
    if brand_of(word, lists) is not None:
        return [f"TAG_BRAND_{brand_of(word, lists)}"]
    if lemma is None:
        return []
    slang = next((k for k in ("slang_pos", "slang_neg") if lemma in lists[k]), None)
    found = {"TAG_ELONGATED": ELONG.search(word), f"TAG_{slang}".upper(): slang, "TAG_PROFANITY": lemma in lists["profanity"]}
    return [tag for tag, holds in found.items() if holds]


def annotate(text, sets, lemmas, letters="а-яё", heads=None):
    """Processed text, comma-joined tags and topics of one post."""
    table = token_table(text, letters)
    words = table["word"]
    negated = negated_by_previous(words, sets["negator"]) if heads is None else negated_by_parse(words, heads)
    finals = [final_lemma(w, n, lemmas) if is_content(w, sets) else None for w, n in zip(words, negated)]
    tags = [tag for tag, holds in POST_RULES.items() if holds(text.lower(), sets)]
    tags += [tag for w, lemma in zip(words, finals) for tag in token_tags(w, lemma, sets)]
    kept = [lemma for lemma in finals if lemma is not None]
    return " ".join(kept), ",".join(tags), {topic for lemma in kept for topic in sets["topic"].get(lemma, ())}
