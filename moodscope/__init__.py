"""moodscope: Spark-native daily features for phone-sensing mood studies.

The package turns raw phone sensor logs and self-reports into pseudonymised
participant-day features, enriches them with weather, deadlines and calendar
context, scores a daily public mood index from news events and search
interest, and joins everything into an analysis panel.

Every operator is a lazy function from DataFrames to DataFrames; nothing
collects rows or loops over participants or days on the driver.
"""

__version__ = "0.1.0"
