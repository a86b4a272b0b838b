"""Hand-derived annotation cases: tag order, lemmas, negation, elongation, brands, topics."""

import pytest

from postlens.operators.annotate import annotate_posts
from postlens.profile import Profile
from tests.profiles import lemmas_df, golden_profile

CASES = [
    (0, "Озон топ!! Цены 👍", "топ цена", "EMO_POS,EXCLAM_STRONG,BRAND_OZON,SLANG_POS", "PRICING"),
    (1, "Ну да, доставка ужас! 😡", "доставка ужас", "EMO_NEG,SARCASM,SLANG_NEG", "DELIVERY_TIME"),
    (2, "это не круто", "NEG_круто", "", ""),
    (3, "крууууто классс", "круто клас", "ELONGATED,SLANG_POS,ELONGATED", ""),
    (4, "ахаха бот?? блин блин", "ахаха бот блин блин", "QUESTION_STRONG,LAUGHTER,PROFANITY,PROFANITY", "CHATBOT"),
    (5, "#скидки вб http://a.ru/поиск", "скидка", "HASHTAG,BRAND_Wildberries", "PRICING"),
    (6, "Ozon :) ❤️ Яндекс Маркет", "яндекс маркет", "", ""),
    (7, "хихи ооо на озоне", "хихи о озон", "ELONGATED", ""),
    (8, "аналогично! подбор поиск курьера", "аналогично подбор поиск курьер", "SARCASM",
     "PERSONALIZATION,SUGGESTIONS,DELIVERY_TIME"),
    (9, "нет скидки", "NEG_скидка", "", ""),
    (10, "12345", "", "", ""),
]


def _expand(prefix, joined):
    return ",".join(prefix + x for x in joined.split(",")) if joined else ""


@pytest.fixture(scope="module")
def annotated(spark):
    posts = spark.createDataFrame([(i, t) for i, t, *_ in CASES], "post_id long, combined_text string")
    out = annotate_posts(posts, golden_profile(), lemmas_df(spark))
    return {r.post_id: r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_golden_text(annotated, case):
    pid, _, text, tags, topics = case
    row = annotated[pid]
    assert row.processed_text == text
    assert row.tags_str == _expand("TAG_", tags)
    assert row.topics_str == _expand("TOPIC_", topics)
    assert row.tags == (row.tags_str.split(",") if row.tags_str else [])


def test_every_post_survives(annotated):
    assert sorted(annotated) == [c[0] for c in CASES]


def test_parsed_negation_heads(spark):
    posts = spark.createDataFrame([(9, "нет скидки")], "post_id long, combined_text string")
    parse = spark.createDataFrame([(9, 0, 0), (9, 0, 0)], "row_id long, token_pos int, head_pos int")
    row = annotate_posts(posts, golden_profile(), lemmas_df(spark), parse=parse).first()
    assert row.processed_text == "скидка"
    assert row.topics_str == "TOPIC_PRICING"


def test_no_parse_rows_means_nothing_negated(spark):
    posts = spark.createDataFrame([(2, "это не круто")], "post_id long, combined_text string")
    parse = spark.createDataFrame([], "row_id long, token_pos int, head_pos int")
    row = annotate_posts(posts, golden_profile(), lemmas_df(spark), parse=parse).first()
    assert row.processed_text == "круто"
    assert row.tags_str == "TAG_SLANG_POS"


def test_shuffled_lemma_join_matches_broadcast(spark):
    posts = spark.createDataFrame([(i, t) for i, t, *_ in CASES], "post_id long, combined_text string")
    found = []
    for size in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        try:
            annotated = annotate_posts(posts, golden_profile(), lemmas_df(spark))
            found.append(sorted(annotated.select("post_id", "processed_text", "tags_str", "topics_str").collect()))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found[0] == found[1]


def test_wide_letters_keep_latin_aliases(spark):
    posts = spark.createDataFrame([(1, "OZON отличный")], "post_id long, combined_text string")
    prof = golden_profile().with_letters("a-zß-öø-ÿа-яё")
    row = annotate_posts(posts, prof, lemmas_df(spark)).first()
    assert row.tags_str == "TAG_BRAND_OZON"
    assert row.processed_text == "отличный"


def test_any_number_of_topics(spark):
    words = [a + b + "ок" for a in "бвгджзклмн" for b in "аеиоуыэюя"][:70]
    rows = [("topic", word, f"TOPIC_{i:02}", i) for i, word in enumerate(words)]
    posts = spark.createDataFrame([(1, f"{words[69]} {words[62]} {words[3]}"), (2, "другой")], "post_id long, combined_text string")
    found = annotate_posts(posts, Profile.from_rows(rows), lemmas_df(spark)).select("post_id", "topics").collect()
    assert dict(map(tuple, found)) == {1: ["TOPIC_03", "TOPIC_62", "TOPIC_69"], 2: []}
