"""SQL text shared by the queries that state several jobs' results (DuckDB dialect)."""


def clean_sql(source: str = "residents") -> str:
    """Person records of ``source`` with NaN read as null (a CTE named ``clean``)."""
    return f"""
clean AS (
  SELECT *, (CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END) AS _x, (CASE WHEN lower(capital_gains::VARCHAR) LIKE '%nan' THEN NULL ELSE capital_gains END) AS _g
  FROM {source}
)"""


# Person records with NaN read as null.
CLEAN_RESIDENTS = clean_sql()


def bracket_sql(x: str) -> str:
    """Bracket tax of the default schedule as a SQL expression."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE "
        f"0.3148::DOUBLE * greatest(0.0::DOUBLE, least({x}, 5353632.0::DOUBLE) - 0.0::DOUBLE) + "
        f"0.3798::DOUBLE * greatest(0.0::DOUBLE, least({x}, 20383644.0::DOUBLE) - 5353632.0::DOUBLE) + "
        f"0.4628::DOUBLE * greatest(0.0::DOUBLE, {x} - 20383644.0::DOUBLE) END)"
    )


def assessed_sql(source: str = "residents", rate: str = "0.1494::DOUBLE") -> str:
    """CTEs ending in ``assessed``: every record of ``source`` with the default schedule's levies.

    ``rate`` is the municipal rate as a SQL expression over the record (see assess_taxes).
    """
    return (
        "WITH"
        + clean_sql(source)
        + f""",
levied AS (
  SELECT *, {bracket_sql('_x')} AS _br,
         CASE WHEN _x IS NULL THEN NULL ELSE {rate} * greatest(0.0::DOUBLE, _x) END AS _m
  FROM clean
),
grossed AS (SELECT *, _br + _m AS _gross FROM levied),
netted AS (
  SELECT *, CASE WHEN _gross IS NULL THEN NULL ELSE greatest(0.0::DOUBLE, _gross - 779112.0::DOUBLE) END AS _net
  FROM grossed
),
parts AS (
  SELECT *,
    CASE WHEN age IS NULL THEN NULL
         WHEN age < 16 THEN (CASE WHEN _x IS NULL THEN NULL ELSE 0.06::DOUBLE * greatest(0.0::DOUBLE, _x - 180000.0::DOUBLE) END)
         ELSE _net END AS income_tax,
    CASE WHEN age IS NULL OR _x IS NULL THEN NULL
         WHEN age < 16 THEN 0.0::DOUBLE
         WHEN _gross IS NULL OR _net IS NULL OR _m IS NULL THEN NULL
         WHEN _gross > 0 AND _net > 0 THEN _m * _net / _gross
         ELSE 0.0::DOUBLE END AS municipal_tax,
    CASE WHEN _g IS NULL THEN NULL ELSE 0.22::DOUBLE * greatest(0.0::DOUBLE, _g - 300000.0::DOUBLE) END AS capital_gains_tax,
    CASE WHEN age IS NULL THEN NULL WHEN age >= 18 THEN 20900.0::DOUBLE ELSE 0.0::DOUBLE END AS broadcasting_fee,
    CASE WHEN age IS NULL THEN NULL WHEN age >= 18 THEN 13749.0::DOUBLE ELSE 0.0::DOUBLE END AS elderly_fund_fee
  FROM netted
),
assessed AS (
  SELECT *, broadcasting_fee + elderly_fund_fee AS fixed_fees,
         income_tax + capital_gains_tax + (broadcasting_fee + elderly_fund_fee) AS total_tax
  FROM parts
)"""
    )


# Every person record with the default schedule's levies.
ASSESSED_RESIDENTS = assessed_sql()


def uniform_sql(key: str, stream: str, seed: int = 42) -> str:
    """The hashed uniform draw as a SQL expression over a text key."""
    return (
        f"((('0x' || substr(md5('{seed}:' || ({key}) || ':{stream}'), 1, 13))::BIGINT)::DOUBLE + 0.5) "
        f"/ 4503599627370496.0::DOUBLE"
    )


def recode_gender_sql(col: str) -> str:
    return (
        f"CASE lower(trim({col})) WHEN 'male' THEN 'Male' WHEN 'm' THEN 'Male' WHEN 'karlar' THEN 'Male' "
        f"WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female' WHEN 'konur' THEN 'Female' END"
    )
