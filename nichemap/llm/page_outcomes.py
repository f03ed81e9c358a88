"""Label fetched pages as good or bad from their HTML. The labels determine host reputation.

The rules are column expressions. Each regex runs in a single pass, even on unclosed markup.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
)

from nichemap.functions.columns import ColumnOrName, let

# HTML comments, and elements that contain code or site-wide boilerplate.
_BOILERPLATE = r"(?is)<(?:!--.*?(?:-->|\z)|(title|script|style|nav|aside|footer)(?=[\s>]).*?(?:</\1\s*>|\z))"
_LINK = r"(?is)<a(?=[\s>]).*?(?:</a\s*>|\z)"
_MARKUP = r"<[a-zA-Z/!][^<>]*+>|&#?\w++;"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class PageRules:
    """Thresholds that flag a page as bad for too few words, too much link text or too many symbols."""

    min_words: int = 50
    max_link_percent: int = 50
    max_symbol_percent: int = 10

    def is_bad(self, html: ColumnOrName) -> Column:
        """Evaluate the rules on the full page. An empty page is bad; null HTML (e.g. an unfetched page) gives null."""

        def strip_markup(markup: Column) -> Column:
            return regexp_replace(markup, _MARKUP, " ")

        def violates_rules(content: Column, text: Column, word_count: Column) -> Column:
            link_text = strip_markup(
                array_join(regexp_extract_all(content, lit(_LINK), 0), " ")
            )
            return (
                (word_count < self.min_words)
                | (
                    100 * regexp_count(link_text, lit(_WORD)).cast("long")
                    > self.max_link_percent * word_count
                )
                | (
                    100 * regexp_count(text, lit(_SYMBOL)).cast("long")
                    > self.max_symbol_percent * word_count
                )
            )

        def evaluate_page(content: Column, text: Column) -> Column:
            return let(
                regexp_count(text, lit(_WORD)).cast("long"),
                lambda word_count: violates_rules(content, text, word_count),
            )

        content = regexp_replace(html, _BOILERPLATE, " ")
        return let(
            content,
            lambda content: let(
                strip_markup(content), lambda text: evaluate_page(content, text)
            ),
        )
