"""A small analysis profile and lemma table used by the golden tests."""

from postlens.profile import Profile

TEST_LEXICON = [
    ("negator", "не", None, None),
    ("negator", "нет", None, None),
    ("negator", "ни", None, None),
    ("negator", "никогда", None, None),
    ("stopword", "не", None, None),
    ("stopword", "нет", None, None),
    ("stopword", "ни", None, None),
    ("stopword", "никогда", None, None),
    ("stopword", "это", None, None),
    ("stopword", "очень", None, None),
    ("brand", "озон", "OZON", None),
    ("brand", "ozon", "OZON", None),
    ("brand", "вб", "Wildberries", None),
    ("brand", "яндекс маркет", "Yandex Market", None),
    ("slang_pos", "топ", None, None),
    ("slang_pos", "круто", None, None),
    ("slang_pos", "класс", None, None),
    ("slang_neg", "ужас", None, None),
    ("profanity", "блин", None, None),
    ("emoji_pos", "👍", None, None),
    ("emoji_pos", "❤️", None, None),
    ("emoji_pos", ":)", None, None),
    ("emoji_neg", "😡", None, None),
    ("sarcasm", "ну да", None, None),
    ("sarcasm", "логично", None, None),
    ("topic", "бот", "TOPIC_CHATBOT", 1),
    ("topic", "подбор", "TOPIC_PERSONALIZATION", 2),
    ("topic", "цена", "TOPIC_PRICING", 3),
    ("topic", "скидка", "TOPIC_PRICING", 3),
    ("topic", "поиск", "TOPIC_SUGGESTIONS", 4),
    ("topic", "доставка", "TOPIC_DELIVERY_TIME", 5),
    ("topic", "курьер", "TOPIC_DELIVERY_TIME", 5),
    ("boost_pos", "TAG_EMO_POS", None, None),
    ("boost_pos", "TAG_SLANG_POS", None, None),
    ("boost_pos", "TAG_EXCLAM_STRONG", None, None),
    ("boost_neg", "TAG_EMO_NEG", None, None),
    ("boost_neg", "TAG_SLANG_NEG", None, None),
    ("boost_neg", "TAG_PROFANITY", None, None),
]

TEST_LEMMAS = [("цены", "цена"), ("скидки", "скидка"), ("курьера", "курьер"), ("озоне", "озон")]


def golden_profile() -> Profile:
    return Profile.from_rows(TEST_LEXICON)


def lexicon_df(spark):
    return spark.createDataFrame(TEST_LEXICON, "kind string, term string, value string, ord int")


def lemmas_df(spark):
    return spark.createDataFrame(TEST_LEMMAS, "word string, lemma string")
