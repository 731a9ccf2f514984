"""Rule-based risk scoring for individual readings."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

# Heat risk starts at 80 degrees. Risk reaches 1 at 40 degrees above that, or at a vibration of 10.
SAFE_TEMPERATURE = 80.0
FULL_RISK_OVERHEAT = 40.0
FULL_RISK_VIBRATION = 10.0
# A reading or window is high-risk when its score is strictly above this threshold.
RISK_THRESHOLD = 0.7


def risk_score(temperature: Column, vibration: Column) -> Column:
    """Return the sum of heat and vibration risk, capped at 1.

    There is no lower bound, so negative vibration can produce a negative score. A NaN temperature
    contributes 0, while a NaN sum is scored as 1.
    """
    is_safe_or_nan = (temperature <= SAFE_TEMPERATURE) | isnan(temperature)
    heat_risk = when(is_safe_or_nan, 0.0).otherwise(
        (temperature - SAFE_TEMPERATURE) / FULL_RISK_OVERHEAT
    )
    total_risk = heat_risk + vibration / FULL_RISK_VIBRATION
    return when(total_risk > 1, 1.0).otherwise(total_risk)
