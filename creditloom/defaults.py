"""The dates of the current model cycle. Jobs take them as arguments and never read the clock."""

from datetime import date

# The as-of date of the extract.
AS_OF = date(2021, 12, 3)

# The QA window, inclusive at both ends. Models are trained on earlier data.
QA_START = date(2021, 9, 20)
QA_END = date(2021, 12, 2)
