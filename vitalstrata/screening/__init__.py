"""Annual glycemic screening programme: schedule, weight bands and expected result ranges."""
