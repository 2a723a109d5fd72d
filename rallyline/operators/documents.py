"""Operators over landed match and score documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyline.functions import scoring
from rallyline.operators.latest import latest_per_key

LANDING_ORDER = ["landed_at", "source_file"]


def latest_match_docs(docs: DataFrame) -> DataFrame:
    """Each match id's most recently landed document (ties: greatest source file)."""
    return latest_per_key(docs, ["id"], LANDING_ORDER)


def usable_score_docs(docs: DataFrame) -> DataFrame:
    """Score documents that carry a ``sets`` array (an empty array counts as present)."""
    return docs.where(F.col("sets").isNotNull())


def latest_usable_score_docs(docs: DataFrame) -> DataFrame:
    """Each id's most recently landed score document that has ``sets``."""
    return latest_per_key(usable_score_docs(docs), ["id"], LANDING_ORDER)


def ids_with_usable_scores(docs: DataFrame) -> DataFrame:
    return usable_score_docs(docs).select("id").distinct()


def flatten_records(df: DataFrame, sep: str = "_", max_level: int | None = None) -> DataFrame:
    """Nested records as flat columns named ``parent<sep>child``; arrays stay whole.

    Struct columns are expanded in place, down to ``max_level`` levels (all
    levels by default); a null struct gives nulls in all of its columns.
    """
    out: list[Column] = []

    def walk(name: str, path: Column, dtype, level: int) -> None:
        if hasattr(dtype, "fields") and (max_level is None or level < max_level):
            for f in dtype.fields:
                walk(f"{name}{sep}{f.name}", path[f.name], f.dataType, level + 1)
        else:
            out.append(path.alias(name))

    for field in df.schema.fields:
        walk(field.name, F.col(field.name), field.dataType, 0)
    return df.select(out)


def last_point_of_set(set_col: Column) -> tuple[Column, Column, Column]:
    """The last game's number and score, and its last point string, of a set element (array order)."""
    last_game = F.try_element_at(set_col["games"], F.lit(-1))
    last_point = F.try_element_at(last_game["points"], F.lit(-1))
    return last_game["game_number"], last_game["game_score"], last_point


def set_winners_of_document(sets_col: Column) -> Column:
    """Array of set winners (1, 2 or 0) of a score document, from each set's last game and point."""

    def winner(s: Column) -> Column:
        _, game_score, point = last_point_of_set(s)
        return scoring.set_winner(
            scoring.closing_games(game_score, 0),
            scoring.closing_games(game_score, 1),
            scoring.closing_points(point, 0),
            scoring.closing_points(point, 1),
        )

    return F.transform(sets_col, winner)
