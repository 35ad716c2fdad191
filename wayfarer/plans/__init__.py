"""The analyses: functions from clean DataFrames to result DataFrames."""
