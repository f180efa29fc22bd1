"""``DataFrame -> DataFrame`` transforms over the view log and its dimensions.

Operators take grouping keys (``by``) so one plan covers all days, weeks,
titles or channels at once.
"""
