"""Domain transforms: staging, merging, the balance report, feed checks, card
history and spending analytics. Each is a function of DataFrames."""
