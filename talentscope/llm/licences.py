"""Licence scans: texts that are a known licence, whatever its case, punctuation, spelling and copyright lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.llm.licence_texts import LICENCE_TEXTS, licence_versions
from talentscope.llm.storage import set_aside

#: Spellings that make no difference, each as (pattern, written as).
SPELLINGS = (("licence", "license"), ("sub-?licens", "sublicens"), ("acknowledgement", "acknowledgment"),
             ("authoris", "authoriz"), ("favour", "favor"), ("fulfilment", "fulfillment"), ("judgement", "judgment"),
             ("merchantibility", "merchantability"), ("non-?infringement", "noninfringement"), ("organis", "organiz"),
             ("per cent", "percent"), ("utilis", "utiliz"), ("whilst", "while"), ("wilful", "willful"),
             ("https?://", ""), (r"copyright\s+(owner|holder)", "copyright holder"),
             (r"regents\s+(and|or)\s+contributors", "copyright holders $1 contributors"),
             (r"copyright\s+holders?", "copyright holder"),
             (r"neither\s+the\s+names?\s+of\s[^;:]{1,99}?\snor\s+the\s+names\s+of\s+\w+\s+contributors", "neither contributors"))
#: Notices inside a licence's own text, wherever its lines break: the copyright and the addresses of the Free Software
#: Foundation, and owners yet to be filled in. Commas and full stops are gone by then.
OWN_NOTICES = (r"copyright\s+(\(c\)\s+)?([\d\s]+free\s+software\s+foundation\s+inc|_+(\s+all\s+rights\s+reserved)?"
               r"|\S*(yyyy|year|19yy|19xx)\S*\s+\S?(name\s+of\s+(author|copyright\s+owner)|your\s+name)\S?)"
               r"|<https?://fsforg/?>|(51\s+franklin\s+st(reet)?\s+fifth\s+floor\s+boston|59\s+temple\s+place\s+(-\s+)?suite\s+330\s+boston"
               r"|675\s+mass\s+ave\s+cambridge)\s+ma\s+[\d-]+(\s+usa)?")
#: Lines that name the owner, after marks of a comment or list. Lines of a licence's own that happen to begin with
#: "copyright" or "(c)", as in "copyright holders", stay.
OWNER_LINES = (r"(?m)^[ \t#*/;%.-]*+(?:(?:copyright\b(?!\W+(?:and|are|conditions|disclaimer|doctrines|holders?|if|in|interests?|laws?|like"
               r"|licen[cs]es?|notices?|of|on|or|owners?|ownership|patent|permissions?|resulting|statements?|the\s+(?:library|software)|treaty)\b)"
               r"|\(c\)(?!\s+(?:representations|the\s+licenses|under|you)\b)|©).*|all rights reserved[ \t#*/;%.-]*+)$")


def normalised(text: Column) -> Column:
    """Lower case without copyright lines, with one spelling, and words parted by single spaces."""
    plain = F.replace(F.replace(F.lower(text), F.lit(",")), F.lit("."))
    plain = F.regexp_replace(F.regexp_replace(plain, OWN_NOTICES, " "), OWNER_LINES, " ")
    for pattern, written in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, written)
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    """Digest of a normalised text; null where nothing is left of it."""
    plain = normalised(text)
    return F.when(plain != "", F.sha2(plain, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the library: ``licence`` and ``text``, a row for each version of a text."""
    return spark.createDataFrame([(licence, text) for licence in LICENCE_TEXTS for text in licence_versions(licence)],
                                 "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``licence`` to every row: the name of the licence that its whole text is, or null.

    ``known`` has ``licence`` and ``text``. Of known licences that are equal
    when normalised, the first by name counts. Null texts and texts without a
    word are no licence. Repeated rows and other columns stay; a column named
    ``licence`` is replaced.
    """
    digests = known.select(digest(F.col("text")).alias("_known"), "licence").where("_known is not null") \
        .groupBy("_known").agg(F.min("licence").alias("licence"))
    packed, bring_back = set_aside(docs.drop("licence"), text_col)
    own = packed.withColumn("_digest", digest(F.col(text_col)))
    return bring_back(own.join(digests, own["_digest"] == digests["_known"], "left").drop("_digest", "_known"))
