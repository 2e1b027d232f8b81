"""Jobs that learn rules, repairs and priorities from the sheets and from past findings."""
