"""Business rules that determine which registry records are published."""

from __future__ import annotations

from dataclasses import dataclass

# The eleven CNAE activity codes classified as logistics.
LOGISTICS_CODES = tuple(
    "5211701 5211702 5211799 5250801 5250802 5250803 5250804 5310501 5320201 5320202 4930201".split()
)

# Brazil's 27 state codes, and EX for sites abroad.
STATES = tuple(
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO EX".split()
)

# Registry sentinel values for sites abroad, which have no official municipality code.
ABROAD_STATE = "EX"
ABROAD_CODE = "9707"

ACTIVITY_GROUP_DIGITS = 4


@dataclass(frozen=True)
class Rules:
    """Filter criteria for establishments. The defaults select active logistics operators.

    ``comma_bounded`` only matches codes directly delimited by commas, so it misses a code after ``", "``.
    By default, spaces in the list of secondary activities are ignored.
    """

    active_status: str = "02"
    activity_codes: tuple[str, ...] = LOGISTICS_CODES
    comma_bounded: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.activity_codes, str) or not self.activity_codes:
            raise ValueError("activity_codes must be a non-empty sequence of codes")
        if any(not code or "," in code or " " in code for code in self.activity_codes):
            raise ValueError(
                "an activity code cannot be empty or hold a comma or a space"
            )
        object.__setattr__(
            self, "activity_codes", tuple(dict.fromkeys(self.activity_codes))
        )

    @property
    def activity_groups(self) -> dict[str, tuple[str, ...]]:
        """The activity codes grouped by four-digit prefix, in ascending prefix order."""
        groups = sorted({code[:ACTIVITY_GROUP_DIGITS] for code in self.activity_codes})
        return {
            group: tuple(
                code
                for code in self.activity_codes
                if code[:ACTIVITY_GROUP_DIGITS] == group
            )
            for group in groups
        }


DEFAULT_RULES = Rules()
