"""Line-level deduplication: remove boilerplate lines that occur in many documents.

Only a 16-byte hash of each line is shuffled for counting. The texts are shuffled once, to join with the positions of
the lines to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    length,
    lit,
    posexplode,
    sha2,
    split,
    substring,
    translate,
    unhex,
)

from matinee.llm.documents import (
    ASCII_WHITESPACE,
    pack_documents,
    row_key,
    unpack_documents,
)
from matinee.operators.frames import summarize
from matinee.operators.skew import hot_keys_from_counts, join_lookup
from matinee.sources.scratch import materialize


def drop_common_lines(
    documents: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the count before removal) and ``n_dropped`` to every row.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. A normalized line that has at least
    ``min_chars`` code points and occurs in at least ``min_documents`` documents is removed everywhere except in the
    document with the largest id. The remaining lines keep their order.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same ``doc_id`` count as one
    document and are all retained; a null id is treated as a regular id that sorts first. Empty input gives empty
    output. Other columns pass through, including nulls, but existing ``n_lines`` and ``n_dropped`` are overwritten.
    """
    lines = documents.select(
        row_key().alias("row_key"),
        posexplode(split("text", "\n")).alias("position", "line"),
    )
    trimmed = lines.withColumn("line", btrim("line", lit(ASCII_WHITESPACE))).filter(
        length("line") >= min_chars
    )
    normalized_line = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    line_hash = unhex(substring(sha2(normalized_line, 256), 1, 32)).alias("line_hash")
    hashed = materialize(
        trimmed.select("row_key", "position", line_hash), "line-hashes"
    )

    counts_per_doc = hashed.groupBy("line_hash", "row_key.doc_id").count()
    counts = summarize(
        counts_per_doc,
        ["line_hash"],
        documents="count(1)",
        lines="sum(count)",
        keeper="max(doc_id)",
    )
    common_lines = materialize(
        counts.filter(col("documents") >= min_documents), "common-lines"
    )

    hot_keys = hot_keys_from_counts(common_lines, "line_hash", "lines")
    matches = join_lookup(
        hashed, common_lines, "line_hash", "inner", hot_keys, "row_key, position"
    )
    drop_positions = summarize(
        matches.filter("row_key.doc_id IS DISTINCT FROM keeper"),
        ["row_key"],
        lost="collect_set(position)",
    )

    rows = pack_documents(documents).join(drop_positions, "row_key", "left")
    rows = rows.withColumn("lines", split(expr("ifnull(document.text, '')"), "\n"))
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), lost), position -> lines[position])"
    return unpack_documents(
        rows,
        text=expr(
            rf"if(lost IS NULL, document.text, array_join({remaining_lines}, '\n'))"
        ),
        n_lines=expr("bigint(size(lines))"),
        n_dropped=expr("bigint(ifnull(array_size(lost), 0))"),
    )
