"""Extract the main text of web pages, removing menus, adverts and comments with a model trained on labelled pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.batches import slice_batches, utf8_values
from tunemill.llm.crf import ChainModel, fit_crf
from tunemill.llm.fitting import bounded_sample
from tunemill.llm.html_blocks import extract_blocks

BLOCK_SEPARATOR = "\n\n"

_LABELLED_BLOCK_SCHEMA = "page long, position long, features array<string>, follows_sibling boolean, label boolean"


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2_000, penalty: float = 0.3
) -> ChainModel:
    """Train the CRF on at most ``max_pages`` pages, each with its ``html`` and expected main ``text``.

    A block is labelled as main text if it matches a blank-line-delimited section of ``text``. Nulls in either column
    are treated as empty strings. If there are no training blocks, the model keeps every block.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = []
            for page in batch.to_pylist():
                main_blocks = {
                    " ".join(block.split())
                    for block in (page["text"] or "").split(BLOCK_SEPARATOR)
                }
                rows += [
                    {
                        "page": page["page"],
                        "position": position,
                        "features": sorted(block.features),
                        "follows_sibling": block.follows_sibling,
                        "label": block.text in main_blocks,
                    }
                    for position, block in enumerate(extract_blocks(page["html"] or ""))
                ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    sample = bounded_sample(labelled_pages.select("html", "text"), max_pages)
    blocks = (
        sample.withColumn("page", F.monotonically_increasing_id())
        .mapInArrow(label_blocks, _LABELLED_BLOCK_SCHEMA)
        .toArrow()
    )
    return fit_crf(
        blocks.sort_by([("page", "ascending"), ("position", "ascending")]), penalty
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Pages are parsed in full, with no length or depth limit. Null or empty HTML, or a page without main text, yields
    an empty string. Rows are processed independently, so duplicates and nulls in other columns are preserved. Empty
    input returns an empty DataFrame. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_text(html: bytes) -> str:
        blocks = extract_blocks(html.decode(errors="replace"))
        return BLOCK_SEPARATOR.join(
            block.text
            for block, is_main in zip(blocks, model.decode(blocks))
            if is_main
        )

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(map(extract_text, utf8_values(html)), pa.string())

    extracted = pages.withColumn(
        "text", extract_text_udf(pages["html"].cast("string"))
    ).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
