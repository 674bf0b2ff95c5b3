"""dockweather: weather-adjusted bike-share demand on Spark.

The library reads trip records, a weather-station catalogue and long-form
daily weather observations, matches every start dock to its nearest regional
weather stations with a distributed grid radius join, averages the stations'
daily readings per dock and day, attaches them to trips and dock-day demand,
profiles data quality in single passes and fits a ridge-penalised Poisson
model of demand with a distributed Newton solver.

Every operator is a plain ``DataFrame -> DataFrame`` function; only sinks,
reuse checks and the model fit run Spark actions.
"""

from dockweather.params import DemandParams, RegionParams

__all__ = ["DemandParams", "RegionParams"]
