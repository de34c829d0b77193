-- The built-in keyword lists; direction is 1 for good news or rising demand and -1 for the opposite.
SELECT lexicon, direction, unnest(string_split(listed, ', ')) AS keyword
FROM (VALUES
    ('loading', 1, 'approve, launch, success, breakthrough, growth, surge, effective, new, available, innovative'),
    ('loading', -1, 'shortage, recall, ban, decline, risk, concern, failure, adverse, delay, supply chain'),
    ('full', 1, 'approve, launch, success, breakthrough, growth, surge, effective, new, available, innovative, recommend, relief, treatment, therapy, clinical, trial'),
    ('full', -1, 'shortage, recall, ban, decline, risk, concern, failure, adverse, delay, warning, safety, discontinue, expire'),
    ('demand', 1, 'surge, increase, approve, launch, success, breakthrough, new drug, high demand, growing, effective, available, recommend, prescribe, outbreak, epidemic, pandemic, infection, approve'),
    ('demand', -1, 'recall, shortage, ban, decline, risk, concern, failure, adverse, delay, supply chain, safety, warning, discontinue, alternative, generic, cheap'),
    ('notebook', 1, 'approve, launch, success, breakthrough, growth, surge, effective, new, available, recommend, relief'),
    ('notebook', -1, 'shortage, recall, ban, decline, risk, failure, adverse, delay, warning, discontinue'),
    ('notebook_demand', 1, 'surge, increase, approve, launch, outbreak, epidemic, new drug, growing'),
    ('notebook_demand', -1, 'recall, shortage, ban, decline, failure, adverse, supply chain, discontinue')
) AS lists (lexicon, direction, listed)
