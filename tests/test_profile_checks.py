"""Profile checks: problems are reported, and a strict run refuses conflicting entries."""

import pytest
from postlens.plans.preprocess import check_profile
from postlens.profile import Profile
from tests.profiles import TEST_LEXICON, lemmas_df


def _lexicon(spark, extra):
    return spark.createDataFrame(TEST_LEXICON + extra, "kind string, term string, value string, ord int")


def test_strict_run_refuses_conflicts(spark):
    lex = _lexicon(spark, [("brand", "озон", "Other", None)])
    prof = Profile.from_rows(TEST_LEXICON + [("brand", "озон", "Other", None)])
    assert dict(prof.brands)["озон"] == "OZON"
    with pytest.raises(ValueError):
        check_profile(lex, lemmas_df(spark), prof, strict=True)
    assert check_profile(lex, lemmas_df(spark), prof)["conflict"] == 1
