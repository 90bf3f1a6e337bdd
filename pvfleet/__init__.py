"""pvfleet: photovoltaic fleet telemetry on Spark.

Reads inverter, weather and irradiance readings (tables, uploaded vendor
files or workbooks), maps vendor headers onto one canonical schema,
attaches the nearest-in-time weather to each reading, aligns readings to a
regular grid and rolls them up per source and calendar period, with
data-quality checks and production reports returned as DataFrames.

Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans the work and the same code serves one site or
a whole fleet.
"""

from pvfleet.fields import FIELDS, Field, Rule

__all__ = ["FIELDS", "Field", "Rule"]
