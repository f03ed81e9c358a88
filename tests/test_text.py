"""Tests for text functions against handwritten cases and a character-by-character reference implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from nichemap.functions import prompts, text
from tests.tables import KEYCAP_ONE, evaluate_column_function

SPACES = [chr(code) for code in range(0x3100) if chr(code).isspace()]
EDGE_CASE_TEXTS = st.lists(
    st.text([*SPACES, *KEYCAP_ONE, *"aZ#-é가힣ㅋ😀\N{ZERO WIDTH SPACE}"], max_size=12),
    min_size=40,
)


def reference_clean_text(value: str) -> str:
    keycap_suffixes = (KEYCAP_ONE[1:], KEYCAP_ONE[2:])
    valid_chars = [
        char
        for index, char in enumerate(value)
        if char.isspace() or "가" <= char <= "힣" or (char.isascii() and char.isalnum())
        if not (char.isdigit() and value.startswith(keycap_suffixes, index + 1))
    ]
    return " ".join("".join(valid_chars).lower().split())


def test_clean_text_removes_characters_without_inserting_spaces(spark):
    cases = {
        None: "",
        "  Hello,\n\tWORLD!! ": "hello world",
        "오늘 😀 #맛집#서울": "오늘 맛집서울",
        "ㅋㅋ café": "caf",
        "a\xa0b\N{IDEOGRAPHIC SPACE}c\x1fd": "a b c d",
        f"{KEYCAP_ONE} top 10": "top 10",
        "https://a.example/b": "httpsaexampleb",
        "\N{KELVIN SIGN}": "",
    }
    assert evaluate_column_function(spark, text.clean_text, cases) == list(
        cases.values()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_text_functions_match_python_reference(spark, values):
    def apply_text_functions(column):
        cleaned = text.clean_text(column)
        cleaned_twice = text.clean_text(cleaned)
        is_nonempty = text.is_nonempty_after_cleaning(column)
        return struct(
            cleaned,
            cleaned_twice,
            is_nonempty,
            text.strip(column),
            text.is_blank(column),
            text.words(column),
        )

    for value, result in zip(
        values, evaluate_column_function(spark, apply_text_functions, values)
    ):
        cleaned = reference_clean_text(value)
        assert tuple(result) == (
            cleaned,
            cleaned,
            cleaned != "",
            value.strip(),
            not value.strip(),
            value.split(),
        )


def test_is_blank_matches_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    blank_flags = evaluate_column_function(spark, text.is_blank, characters)
    assert [
        char for char, is_blank in zip(characters, blank_flags) if is_blank
    ] == SPACES


def test_strip_handles_long_whitespace_run_in_one_pass(spark):
    value = "a" + " " * 300_000 + "b"
    assert evaluate_column_function(spark, text.strip, [value + "\n"]) == [value]


def test_null_or_empty_correction_falls_back_to_original(spark):
    results = evaluate_column_function(
        spark,
        lambda column: text.corrected_or_original(column, lit("old")),
        [None, "", " ", "new"],
    )
    assert results == ["old", "old", " ", "new"]


def test_join_fields_keeps_separator_for_null_field(spark):
    assert evaluate_column_function(
        spark, lambda column: text.join_fields(lit("a"), column, lit("c")), [None]
    ) == ["a [SEP]  [SEP] c"]


def test_normalize_handle_removes_only_profile_url_and_slashes(spark):
    raw_handles = [
        f"{text.PROFILE_URL}Ann/",
        f"{text.PROFILE_URL}bo?x=1",
        "@cy ",
        "https://wwwXsocial.example/",
        "/",
        None,
    ]
    handles = evaluate_column_function(spark, text.normalize_handle, raw_handles)
    assert handles == ["Ann", "bo?x=1", "@cy ", "https:wwwXsocial.example", "", None]


def test_listed_lines_strips_leading_dashes(spark):
    # Synthetic chat response.
    response = "- a\n\n-\n \n - -b \r\n\t- c\n1. d"
    assert evaluate_column_function(spark, text.listed_lines, [response, " \n"]) == [
        ["a", "", "b", "- c", "1. d"],
        [],
    ]


def test_fill_template_inserts_values_verbatim(spark):
    rendered = evaluate_column_function(
        spark,
        lambda column: prompts.fill_template("{{{x}}} 100%s", x=column),
        ["{x} %d $1", None],
    )
    assert rendered == ["{{x} %d $1} 100%s", "{} 100%s"]


@pytest.mark.usefixtures("spark")
def test_template_with_unknown_placeholder_is_rejected():
    with pytest.raises(ValueError, match="nickname"):
        prompts.labelling_prompt("name", "bio", "caption", "Who is {nickname}?")


def test_few_shot_prompt_has_one_line_per_example(spark):
    def build_prompt(examples):
        return prompts.few_shot_prompt(lit("IT"), examples, lit(3))

    assert evaluate_column_function(
        spark, build_prompt, [["a", "b"], []], "array<string>"
    ) == [
        "Examples of IT:\n- a\n- b\nWrite 3 new texts, one per line.",
        "Examples of IT:\nWrite 3 new texts, one per line.",
    ]
