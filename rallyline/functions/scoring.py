"""Column expressions for the padel scoring rules.

Every function here returns a native Spark ``Column`` so the rules run inside
whole-stage codegen on every executor; no Python runs per row.

A point row holds the score *before* the point: the game score of the set
(``"5 - 2"``, at six all ``"6 - 6"`` or ``"6-6"``) and the point score of the
game (``"40:15"``, ``"A:40"``; in a tiebreak ``"5-4"`` or ``"5:4"``). The feed
never shows a finished game, so winners and key points are inferred from the
score before each point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallyline.functions.text import whole_number

# Game score "X - Y": two runs of digits around one '-', spaces allowed anywhere.
GAME_SCORE_PATTERN = r"^\s*(\d+)\s*-\s*(\d+)\s*$"

# Point score "X:Y" or "X-Y": leading spaces and spaces after the separator are
# dropped, any other space is kept, so "15 : 0" reads as "15 " and "0".
POINT_SCORE_PATTERN = r"^\s*([^:\-]+)\s*[:\-]\s*([^:\-]+)\s*$"

# Rank of a point token in a normal game, exact text: 0, 15, 30, 40, advantage.
POINT_RANKS = {"0": 0, "15": 1, "30": 2, "40": 3, "A": 4}

DIGITS_ONLY = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def false_if_null(c: Column) -> Column:
    """Flags are never null: a comparison with a missing value is false."""
    return F.coalesce(c, F.lit(False))


def game_score_team(game_score: Column | str, team: int) -> Column:
    """Games of ``team`` (1 or 2) from a game-score text, null unless it is digits '-' digits.

    Once the text matches the pattern, splitting on its one '-' gives two runs
    of digits with surrounding white space, which the integer cast trims; this
    costs one regular-expression test per row instead of one per team.
    """
    text = _col(game_score)
    return F.when(text.rlike(GAME_SCORE_PATTERN), F.get(F.split(text, "-"), team - 1).try_cast("int"))


def point_score_team(point_score: Column | str, team: int) -> Column:
    """Point token of ``team`` (1 or 2), kept as text; ``'nan'`` and non-matching text give null."""
    token = F.regexp_extract(_col(point_score), POINT_SCORE_PATTERN, team)
    return F.nullif(F.nullif(token, F.lit("")), F.lit("nan"))


def is_tiebreak(g1: Column | str, g2: Column | str) -> Column:
    """A game played at six games all is a tiebreak."""
    return false_if_null((_col(g1) == 6) & (_col(g2) == 6))


def _digit_value(token: Column) -> Column:
    """Numeric value of a token made only of digits, else null."""
    return F.when(token.rlike(DIGITS_ONLY), token.try_cast("long"))


def is_deuce(tiebreak: Column, p1: Column | str, p2: Column | str) -> Column:
    """40:40, or a tiebreak level at six points or more (digit tokens only)."""
    p1, p2 = _col(p1), _col(p2)
    forty_all = (p1 == "40") & (p2 == "40")
    tiebreak_level = tiebreak & (p1 == p2) & (_digit_value(p1) >= 6)
    return false_if_null(forty_all | tiebreak_level)


def point_rank(token: Column | str) -> Column:
    """Rank 0..4 of a normal-game token (0, 15, 30, 40, A); anything else is null."""
    ranks = F.create_map(*[x for k, v in POINT_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(ranks, _col(token))


def point_value(tiebreak: Column, token: Column | str) -> Column:
    """The number compared to find the game leader: tiebreak points or normal-game rank."""
    token = _col(token)
    return F.when(tiebreak, _digit_value(token)).otherwise(point_rank(token).cast("long"))


def game_leader(v1: Column, v2: Column) -> Column:
    """1 or 2 for the team ahead in the current game, 0 when level or a value is unknown."""
    return F.when(v1 > v2, F.lit(1)).when(v2 > v1, F.lit(2)).otherwise(F.lit(0))


def _for_leader(leader: Column, team_1_value: Column, team_2_value: Column) -> Column:
    return F.when(leader == 1, team_1_value).when(leader == 2, team_2_value)


def is_game_point(tiebreak: Column, leader: Column, v1: Column, v2: Column) -> Column:
    """The leader wins the game by winning this point.

    Normal game: the leader has advantage, or has 40 against 30 or less.
    Tiebreak: one more point gives at least 7 with a lead of at least 2.
    """
    lead = _for_leader(leader, v1, v2)
    other = _for_leader(leader, v2, v1)
    normal = (lead == 4) | ((lead == 3) & (other <= 2))
    breaker = (lead + 1 >= 7) & (lead + 1 - other >= 2)
    return false_if_null((leader != 0) & F.when(tiebreak, breaker).otherwise(normal))


def is_set_point(game_point: Column, leader: Column, g1: Column, g2: Column) -> Column:
    """A game point after which the leader's games reach 6 with a 2-game lead, or 7."""
    lead = _for_leader(leader, g1, g2)
    other = _for_leader(leader, g2, g1)
    wins_set = (lead + 1 >= 6) & ((lead + 1 - other >= 2) | (lead + 1 == 7))
    return false_if_null(game_point & wins_set)


def is_match_point(set_point: Column, leader: Column, s1: Column, s2: Column, sets_to_win: int = 2) -> Column:
    """A set point after which the leader's sets reach ``sets_to_win``."""
    lead = _for_leader(leader, s1, s2)
    return false_if_null(set_point & (lead + 1 >= sets_to_win))


def closing_part(text: Column | str, separator_pattern: str, index: int) -> Column:
    """Part ``index`` (0-based) of ``text`` split on a separator, as a whole number after trimming.

    This is the lenient split used to decide set winners: ``'6 -'`` gives 6 and
    null, ``'A:40'`` gives null and 40.
    """
    return whole_number(F.get(F.split(_col(text), separator_pattern), index))


def closing_games(game_score: Column | str, index: int) -> Column:
    return closing_part(game_score, "-", index)


def closing_points(point_score: Column | str, index: int) -> Column:
    return closing_part(point_score, "[:\\-]", index)


def set_winner(g1: Column, g2: Column, t1: Column, t2: Column) -> Column:
    """Winner of a set from its closing scores: more games, or level games and more points.

    A team leading an unfinished set is credited with it; anything undecidable is 0.
    """
    team_1 = (g1 > g2) | ((g1 == g2) & (t1 > t2))
    team_2 = (g2 > g1) | ((g1 == g2) & (t2 > t1))
    return F.when(false_if_null(team_1), F.lit(1)).when(false_if_null(team_2), F.lit(2)).otherwise(F.lit(0))


def match_winner(set_winners: Column | str, sets_to_win: int = 2) -> Column:
    """Team (1 or 2) that first won ``sets_to_win`` sets, given the winners of a match's sets in order; null if none did."""

    def reached(team: int) -> Column:
        at = F.filter(F.transform(set_winners, lambda x, i: F.when(x == team, i)), lambda i: i.isNotNull())
        return F.try_element_at(at, F.lit(sets_to_win))

    one, two = reached(1), reached(2)
    return F.when(one.isNotNull() & (two.isNull() | (one < two)), 1).when(two.isNotNull(), 2)
