"""Language identification by compression.

For each language a zstandard raw-content dictionary is made of training text.
A document is compressed with every dictionary, and the language whose
dictionary leaves the fewest bytes wins. Texts are reduced to lower-case
letters and single spaces first, and compressed in short independent chunks,
so that the dictionary counts everywhere in a long text.

Text that is null or has no letter is ``und`` with score 0. The score is the
share of bytes that the best dictionary saves against the second best; the
decision is marked unreliable where it is under ``margin``. Ties go to the
language with more training documents. Without training rows all is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.catalog import table_path

UNDETERMINED = "und"
_CHUNK = 2048


def letters_only(text: Column) -> Column:
    """Lower-case letters, with one space for every run of anything else."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(words.rlike(r"\p{L}"), words).otherwise(F.when(text.isNotNull(), ""))


def fit_dictionaries(training: DataFrame, docs_per_language: int = 250, chars_per_doc: int = 400,
                     dictionary_bytes: int = 65536) -> dict[str, bytes]:
    """Raw dictionary content per language, larger languages first.

    The fit is on a bounded sample: of each language the ``docs_per_language``
    rows with the smallest hashed ids, and ``chars_per_doc`` of each, from a place
    anywhere in the text that another hash of the id chooses."""
    rows = training.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "excerpt")
    places = F.greatest(F.length("text") - 2 * chars_per_doc, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), places).cast("int") + 1
    excerpt = letters_only(F.substring("text", start, F.lit(2 * chars_per_doc)))
    sample = (rows.select("doc_id", "lang", excerpt.alias("excerpt"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
              .select("lang", "place", F.substring("excerpt", 1, chars_per_doc).alias("excerpt")).collect())
    content: dict[str, list[str]] = {}
    for r in sorted(sample, key=lambda r: r["place"]):
        content.setdefault(r["lang"], []).append(r["excerpt"])
    return {lang: " ".join(content[lang]).encode()[:dictionary_bytes]
            for lang in sorted(content, key=lambda lang: (-counts[lang], lang))}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    """Matches from three bytes on and small tables suit short chunks."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False,
        write_dict_id=False, window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=3,
        strategy=zstandard.STRATEGY_LAZY2)
    out = {}
    for lang, content in dictionaries.items():
        # A dictionary below eight bytes is refused; padding adds no words.
        dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        out[lang] = zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)
    return out


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.02) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``reliable`` for every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(dictionaries)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1).to_pylist():
                data = (text or "").encode()
                sizes = sorted((sum(len(c.compress(data[k:k + _CHUNK])) for k in range(0, len(data), _CHUNK)), n, lang)
                               for n, (lang, c) in enumerate(compressors.items())) if data else []
                langs.append(sizes[0][2] if sizes else UNDETERMINED)
                scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else float(len(sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s >= margin for s in scores], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "reliable"])

    return (docs.select(F.col("doc_id").cast("long"), letters_only(F.col("text")).alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, reliable boolean"))


def identify_languages_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = fit_dictionaries(docs.where(~held_out))
    return predict_language(docs, dictionaries).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                       "score", "reliable")
