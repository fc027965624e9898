"""Column expressions for parsing and comparing event answers and computing option positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Node types, spelled exactly as in the questionnaire documents.
GPS = "GpsCoordinateQuestion"
MULTI_SELECT = "MultyOptionsQuestion"
NUMERIC = "NumericQuestion"
SINGLE_SELECT = "SingleQuestion"
TEXT = "TextQuestion"
TEXT_LIST = "TextListQuestion"
COMPUTED = "Variable"

_DELIMITER = "||"


def split_off_variable(parameters: Column) -> tuple[Column, Column]:
    """Split ``variable||answer||roster ids`` on the first ``||`` into the variable and the remainder."""
    variable = F.substring_index(parameters, _DELIMITER, 1)
    remainder = F.substr(parameters, F.instr(parameters, _DELIMITER) + len(_DELIMITER))
    return variable, F.when(parameters.contains(_DELIMITER), remainder)


def split_off_roster(remainder: Column) -> tuple[Column, Column]:
    """Split into the answer and roster ids on the last ``||``, since the answer may itself contain pipes."""
    has_roster = remainder.contains(_DELIMITER)
    roster = F.substring_index(remainder, _DELIMITER, -1)
    answer = F.left(remainder, F.length(remainder) - F.length(roster) - len(_DELIMITER))
    return F.when(has_roster, answer).otherwise(remainder), F.when(
        has_roster, roster
    ).otherwise("")


def is_alteration(
    earlier: Column, later: Column, node_type: Column, yes_no_view: Column
) -> Column:
    """Return whether the later answer changes or removes any part of the earlier one.

    Lists and multi-selects log one event per selection, so adding or reordering items is not an alteration.
    """
    return (
        F.when(earlier == later, False)
        .when(
            node_type == TEXT_LIST,
            _has_removed_elements(F.split(earlier, r"\|"), F.split(later, r"\|")),
        )
        .when(
            ~yes_no_view,
            _has_removed_elements(F.split(earlier, r", |\|"), F.split(later, r", |\|")),
        )
        .when(
            yes_no_view,
            _has_removed_elements(
                _get_yes_no_list(earlier, 1), _get_yes_no_list(later, 1)
            )
            | _has_removed_elements(
                _get_yes_no_list(earlier, 2), _get_yes_no_list(later, 2)
            ),
        )
        .otherwise(~node_type.eqNullSafe(MULTI_SELECT))
    )


def option_position(code: Column, options: Column) -> Column:
    """Return a code's relative position in its option list, from 0 (first) to 1 (last), or null if absent."""
    position = F.array_position(options.cast("array<double>"), code)
    return F.when(
        position > 0, F.bround(F.try_divide(position - 1, F.array_size(options) - 1), 3)
    )


def _has_removed_elements(earlier: Column, later: Column) -> Column:
    return F.array_size(F.array_except(earlier, later)) > 0


def _get_yes_no_list(answer: Column, part_number: int) -> Column:
    """Extract the yes list (part 1) or the no list (part 2) from a yes/no grid answer."""
    return F.array_remove(
        F.split(F.split_part(answer, F.lit("|"), F.lit(part_number)), ", "), ""
    )
