"""Text quality statistics, computed in pure Spark SQL without a shuffle."""

from pyspark.sql import DataFrame

from shelfmill.functions.sql import let, literal, named, evaluate_once
from shelfmill.llm.corpus import TEXT, WORDS, non_blank_lines
from shelfmill.operators.relational import extend

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Length-normalized statistics, as (numerator, denominator) column names.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def text_statistics(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, counts over the full text, and the derived ``RATIOS`` for each row.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that equal
    an earlier line, and ``n_repeat_words`` the words in any window of ``window_words`` that occurs
    more than once. All statistics are zero for a null or blank text.
    """
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({TEXT}, {literal(SYMBOL)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(window_words),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(hashes))",
        "n_capitals": f"regexp_count({TEXT}, {literal(r'\p{Lu}')})",
        "n_digits": f"regexp_count({TEXT}, '[0-9]')",
    }
    expr = f"struct({', '.join(named({name: f'bigint({n})' for name, n in counts.items()}))})"
    expr = let("hashes", "transform(words, word -> xxhash64(word))", expr)
    expr = let("words", WORDS, let("lines", non_blank_lines(TEXT), expr))
    stats = docs.selectExpr("doc_id", f"{evaluate_once(expr)} AS counts").selectExpr(
        "doc_id", "counts.*"
    )
    return extend(
        stats,
        **{
            name: f"{num} / greatest({denom}, 1)"
            for name, (num, denom) in RATIOS.items()
        },
    )


def _count_repeated_words(width: int) -> str:
    """Build a SQL expression that counts the words covered by repeated windows.

    Sorting the windows' 64-bit hashes makes duplicates adjacent. Most texts have no duplicates
    and skip the sort.
    """
    window = (
        f"xxhash64({', '.join(f'hashes[i + {offset}]' for offset in range(width))})"
    )
    windows = f"transform(sequence(0, size(hashes) - {width}), i -> {window})"
    ordered = "sort_array(transform(windows, (hash, i) -> named_struct('hash', hash, 'at', i)))"
    is_duplicate = "one.hash IN (get(ordered, i - 1).hash, get(ordered, i + 1).hash)"
    duplicate_starts = f"array_compact(transform(ordered, (one, i) -> if({is_duplicate}, one.at, NULL)))"
    increments = (
        f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {width}))"
    )
    covered = f"aggregate({increments}, 0, (total, gain) -> total + gain)"
    covered = let(
        "ordered", ordered, let("starts", f"sort_array({duplicate_starts})", covered)
    )
    covered = f"if(size(array_distinct(windows)) = size(windows), 0, {covered})"
    return f"if(size(hashes) <= {width}, 0, {let('windows', windows, covered)})"
