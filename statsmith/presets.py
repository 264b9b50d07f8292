"""Parameter presets: the Icelandic schedules and tables the jobs default to.

Operators take every value below as an argument; only the jobs in ``plans``
pick these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Bracket:
    """One marginal-rate band: ``rate`` applies to the part of the amount in ``[lo, hi)``."""

    lo: float
    hi: float | None
    rate: float


@dataclass(frozen=True)
class TaxSchedule:
    """Personal income-tax rules for one year."""

    brackets: tuple[Bracket, ...]
    municipal_rate: float
    personal_credit: float
    child_age: int
    child_rate: float
    child_allowance: float
    capital_gains_rate: float
    capital_gains_allowance: float
    fee_age: int
    fees: tuple[tuple[str, float], ...] = field(default=())


# Income-tax brackets as applied: the limits 5,353,632 and
# 15,030,012 are used as band widths, so the top rate starts at 20,383,644.
APPLIED_BRACKETS = (
    Bracket(0.0, 5353632.0, 0.3148),
    Bracket(5353632.0, 20383644.0, 0.3798),
    Bracket(20383644.0, None, 0.4628),
)

# The same brackets with the limits read as upper bounds, where the top rate starts at its stated limit.
COMMENTED_BRACKETS = (
    Bracket(0.0, 5353632.0, 0.3148),
    Bracket(5353632.0, 15030012.0, 0.3798),
    Bracket(15030012.0, None, 0.4628),
)

# Default municipal income-tax rate when no sheet or table gives one.
DEFAULT_MUNICIPAL_RATE = 0.1494

# Per-head fees from age 18: broadcasting fee and elderly fund fee, in ISK.
FIXED_FEES = (("broadcasting_fee", 20900.0), ("elderly_fund_fee", 13749.0))

ICELAND_2025 = TaxSchedule(
    brackets=APPLIED_BRACKETS,
    municipal_rate=DEFAULT_MUNICIPAL_RATE,
    personal_credit=779112.0,
    child_age=16,
    child_rate=0.06,
    child_allowance=180000.0,
    capital_gains_rate=0.22,
    capital_gains_allowance=300000.0,
    fee_age=18,
    fees=FIXED_FEES,
)

ICELAND_2025_COMMENTED = TaxSchedule(
    brackets=COMMENTED_BRACKETS,
    municipal_rate=DEFAULT_MUNICIPAL_RATE,
    personal_credit=779112.0,
    child_age=16,
    child_rate=0.06,
    child_allowance=180000.0,
    capital_gains_rate=0.22,
    capital_gains_allowance=300000.0,
    fee_age=18,
    fees=FIXED_FEES,
)

# Seed of every repeatable draw in the default jobs.
SEED = 42

# Occupation labels used by wage shares and person records, in header order.
OCCUPATIONS = (
    "Managers",
    "Professionals",
    "Technicians",
    "OfficeStaff",
    "ServiceCare",
    "IndustrialWorkers",
    "Laborers",
)

# Wage-share header names and the snake-case output columns they feed.
WAGE_SHARE_COLUMNS = (
    ("Alls", "alls"),
    ("Managers", "managers"),
    ("Professionals", "professionals"),
    ("Technicians", "technicians"),
    ("OfficeStaff", "office_staff"),
    ("ServiceCare", "service_care"),
    ("IndustrialWorkers", "industrial_workers"),
    ("Laborers", "laborers"),
)

# Header renames applied after trimming and joining blanks with '_'.
HEADER_RENAMES = {
    "Laun": "wage_band",
    "Alls": "all_occupations",
    "Ár": "year",
    "Mánuður": "month",
    "Flokkur": "category",
}

# Gender spellings (trimmed, lower case) and the label each maps to.
GENDER_SPELLINGS = {
    "male": "Male",
    "m": "Male",
    "karlar": "Male",
    "female": "Female",
    "f": "Female",
    "konur": "Female",
}

# Cube gender codes.
CUBE_GENDERS = {"1": "Male", "2": "Female"}

# Income-cube measure codes 0..5 and their output columns.
INCOME_MEASURES = (
    ("0", "total_income"),
    ("1", "wages"),
    ("2", "capital_gains"),
    ("3", "other_income"),
    ("4", "taxes"),
    ("5", "disposable_income"),
)

# Open employment bands: label spellings (English and Icelandic) and weights per single age.
UNDER_15_LABELS = ("Younger than 15 years", "Yngri en 15 ára")
UNDER_15_WEIGHTS = ((13, 0.5), (14, 0.5))
OVER_70_LABELS = ("70 years and older", "70 ára og eldri")
OVER_70_WEIGHTS = (
    (70, 0.4), (71, 0.3), (72, 0.2), (73, 0.1), (74, 0.05), (75, 0.025),
    (76, 0.01), (77, 0.005), (78, 0.0025), (79, 0.001), (80, 0.0),
)

# Employment roll-up bands (lo, hi) that overlap the detailed bands and are dropped.
EMPLOYMENT_ROLLUPS = ((16, 74), (16, 24), (25, 54), (55, 74))

# Left-closed age-bin edges of the fit diagnostics.
AGE_BIN_EDGES = (0, 20, 30, 40, 50, 60, 70, 80, 90, 120)

# Labelled cells of the official workbooks.
MUNICIPAL_RATE_SHEET = "Öll"
MUNICIPAL_RATE_LABEL = "Meðal útvarsprósenta"
BUDGET_SHEET = "4-1"
BUDGET_TAX_LABEL = "Skatttekjur"
BUDGET_TOTAL_LABEL = "Heildartekjur ríkissjóðs"
ACCOUNTS_REVENUE_LABEL = "Tekjur"
PROPERTY_TAX_SHEET = "Fasteignaskattur"

# Property-tax sheet columns, in sheet order.
PROPERTY_TAX_COLUMNS = (
    "svnr", "municipality", "population", "rate_a", "rate_b", "rate_c",
    "tax_a", "tax_b", "tax_c", "tax_total", "tax_per_capita", "base_a", "base_b", "base_c",
)

# Ledger filter: year, class and kind of property-tax revenue, and the entity parts reported.
LEDGER_YEAR = "2024"
LEDGER_CLASS = "Tekjur"
LEDGER_KIND = "Fasteignaskattur"
LEDGER_PARTS = ("A_hluti", "A_og_B_hluti")
