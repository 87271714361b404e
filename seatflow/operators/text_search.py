"""Many searches over many texts through an inverted index.

A text contains a search only if it contains every piece of it. So each search
picks one piece of up to three letters, the one that the fewest texts hold, and
meets only the texts with that piece; the exact comparison comes after. The
work grows with the matches and near misses, not with searches times texts.
Searches without any letter match nearly every text and share an empty piece
that all texts hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.session import materialize

#: Letters in the longest piece.
PIECE = 3


def _pieces(text: Column, n: int) -> Column:
    """All pieces of ``n`` letters of a text."""
    last = F.length(text) - n + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))


def attribute(value: Column) -> Column:
    """A piece that stands for a whole value, which no text can contain."""
    return F.concat(F.lit("\0="), value)


def text_pieces(*texts: Column) -> Column:
    """Every piece under which a row with these texts can be found."""
    found = [_pieces(F.coalesce(t, F.lit("")), n) for t in texts for n in range(1, PIECE + 1)]
    return F.array_distinct(F.concat(F.array(F.lit("")), *found))


def term_pieces(fixed: Column) -> Column:
    """Pieces to choose from for a search, given the parts (array of strings) that
    a matching text contains letter by letter."""
    long = F.transform(fixed, lambda part: _pieces(part, PIECE))
    short = F.filter(fixed, lambda part: (F.length(part) > 0) & (F.length(part) < PIECE))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(long), short))


def candidates(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join every row of ``terms`` (distinct rows with ``pieces``) with the rows of
    ``texts`` (with ``pieces``, all others columns named differently) that hold its
    rarest piece. What joins is a superset of the matches."""
    columns = [c for c in terms.columns if c != "pieces"]
    choices = materialize(terms.withColumn("piece", F.explode("pieces")).drop("pieces"), "pieces")
    index = texts.withColumn("piece", F.explode("pieces")).drop("pieces")
    held = index.select("piece").join(choices.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = choices.join(held, "piece", "left").groupBy(*columns).agg(
        F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece"))
    # written first, so that a short list of searches is known to be short
    return index.join(materialize(rarest, "searches"), "piece").drop("piece")
