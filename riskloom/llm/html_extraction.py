"""Extract the main text of web pages with two-pass, rule-based block classification.

The first pass classifies each block independently by link density, length and stop-word density. It
labels clear cases good or bad and leaves the rest ambiguous. The second pass resolves each run of
ambiguous blocks from the nearest good or bad block on either side. Python only parses the markup;
both passes are Spark expressions over a single page's blocks, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import sliced_udf, to_python_list
from riskloom.llm.columns import PassthroughColumns, sanitize_text
from riskloom.llm.html_blocks import CONTENT, FURNITURE, parse_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it not of on or she that the they this to was
    we were which will with you
    als auch auf aus bei das dem den der des die ein eine für im ist mit nach nicht sich sie sind und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el es las lo los más no para por se su una y""".split()
)

# Labels are single letters so that a page's labels can be joined into a string. The last two are ambiguous.
_GOOD, _BAD, _LIKELY, _SHORT = "G", "B", "l", "s"

_BLOCKS_SCHEMA = (
    "array<struct<text: string, link_chars: long, region: string, prose: boolean>>"
)
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_chars": pa.int64(),
            "region": pa.string(),
            "prose": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass.

    Attributes:
        max_link_density: A block with a higher fraction of link characters is bad.
        short_chars: A block with fewer characters is ambiguous.
        good_chars, good_stop_density: A block that meets both thresholds is good.
        min_stop_density: Any other block with a lower stop-word density is bad, unless marked as prose.
    """

    max_link_density: float = 0.5
    short_chars: int = 70
    good_chars: int = 150
    good_stop_density: float = 0.2
    min_stop_density: float = 0.1
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the good blocks of each ``html`` page into ``text``, one per line, and add ``n_blocks`` and ``n_kept``.

    Classification also uses the markup. Blocks in menus, headers, footers, sidebars, forms, ads and comments
    are bad. If a page marks up its article, only those blocks are considered, its boundaries count as good
    neighbours, and low stop-word density alone does not make a block bad. Otherwise page boundaries count as bad.

    Null or empty pages, and pages with no good block, produce empty text. Pages are processed independently,
    so duplicates produce the same text. Malformed markup, deep nesting and any page length are supported.
    Other columns are preserved unless they share a name with an output column. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(pages, "html")
    parsed = sliced_udf(pages.sparkSession, _parse_pages, _BLOCKS_SCHEMA)(
        sanitize_text("html")
    )
    classify = partial(_classify_block, rules=rules)
    blocks = F.col("blocks")
    has_article = F.col("declared")
    classified = (
        passthrough.rows.withColumn(
            "blocks",
            F.transform(
                parsed, lambda block: block.withField("label", classify(block))
            ),
        )
        .withColumns(
            {
                "declared": _has_reliable_article_markup(blocks),
                "n_blocks": F.size(blocks),
            }
        )
        .withColumn(
            "blocks",
            F.when(has_article, F.filter(blocks, _in_content)).otherwise(blocks),
        )
        .withColumn(
            "verdicts",
            _reclassify_by_context(
                blocks["label"], F.when(has_article, _GOOD).otherwise(_BAD)
            ),
        )
        .withColumn(
            "kept",
            F.zip_with(
                blocks["text"],
                "verdicts",
                lambda text, label: F.when(label == _GOOD, text),
            ),
        )
        .withColumns(
            {
                "text": F.array_join("kept", "\n"),
                "n_kept": F.size(F.array_compact("kept")),
            }
        )
    )
    return passthrough.restore(classified, ["text", "n_blocks", "n_kept"])


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [parse_blocks(html) for html in to_python_list(pages)], _BLOCKS_ARROW_TYPE
    )


def _in_content(block: Column) -> Column:
    return block["region"] == CONTENT


def _classify_block(block: Column, rules: BlockRules) -> Column:
    char_count = F.char_length(block["text"])
    words = F.split(F.lower(block["text"]), " ")
    stop_count = F.size(
        F.filter(
            words,
            lambda word: F.btrim(word, F.lit(".,;:!?")).isin(*sorted(rules.stop_words)),
        )
    )
    stop_density = stop_count / (
        char_count - F.char_length(F.replace(block["text"], F.lit(" "))) + 1
    )
    has_content_markup = block["prose"] | _in_content(block)
    return (
        F.when(
            (block["region"] == FURNITURE)
            | (block["link_chars"] > rules.max_link_density * char_count),
            _BAD,
        )
        .when(
            char_count < rules.short_chars,
            F.when(has_content_markup, _LIKELY).otherwise(_SHORT),
        )
        .when(
            (char_count >= rules.good_chars)
            & (stop_density >= rules.good_stop_density),
            _GOOD,
        )
        .when(has_content_markup | (stop_density >= rules.min_stop_density), _LIKELY)
        .otherwise(_BAD)
    )


def _has_reliable_article_markup(blocks: Column) -> Column:
    """Check whether the marked-up article contains enough of the page's text to be trusted.

    Teasers are also marked up as articles, but in that case the good text is outside them.
    """

    def count_chars(predicate) -> Column:
        return F.aggregate(
            F.filter(blocks, predicate),
            F.lit(0),
            lambda acc, block: acc + F.length(block["text"]),
        )

    chars_inside = count_chars(
        lambda block: _in_content(block) & (block["label"] != _BAD)
    )
    chars_outside = count_chars(
        lambda block: ~_in_content(block) & (block["label"] == _GOOD)
    )
    return (chars_inside > 0) & (4 * chars_inside >= chars_outside)


def _reclassify_by_context(labels: Column, boundary_label: Column) -> Column:
    """Return an array of each block's final label, followed by the boundary label."""
    label_str = F.concat(boundary_label, F.array_join(labels, ""), boundary_label)
    # If there is no good label to propagate, fall back to treating the likely blocks as good.
    label_str = F.when(label_str.contains(_GOOD), label_str).otherwise(
        F.translate(label_str, _LIKELY, _GOOD)
    )
    resolved = f"[{_GOOD}{_BAD}]"
    ambiguous = f"[{_LIKELY}{_SHORT}]"
    runs = F.regexp_extract_all(
        label_str, F.lit(f"(?=({resolved}{ambiguous}*{resolved}))")
    )
    return F.split(F.array_join(F.transform(runs, _resolve_ambiguous_run), ""), "")


def _resolve_ambiguous_run(run: Column) -> Column:
    """Resolve the ambiguous labels between two good or bad labels, and return all labels except the first.

    Between a good and a bad neighbour, the good label propagates up to and including the farthest likely block.
    """
    prev_label = F.left(run, F.lit(1))
    next_label = F.right(run, F.lit(1))
    run_length = F.length(run) - 2
    ambiguous_labels = F.substring(run, 2, run_length)
    prefix_length = (
        F.when(prev_label == next_label, run_length)
        .when(prev_label == _GOOD, F.length(F.rtrim(ambiguous_labels, F.lit(_SHORT))))
        .otherwise(run_length - F.length(F.ltrim(ambiguous_labels, F.lit(_SHORT))))
    )
    return F.concat(
        F.repeat(prev_label, prefix_length),
        F.repeat(next_label, run_length - prefix_length + 1),
    )
