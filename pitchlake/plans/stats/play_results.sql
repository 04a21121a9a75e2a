-- The results that a play can have.
SELECT unnest(['Single', 'Double', 'Triple', 'HomeRun', 'Error', 'FieldersChoice', 'Out', 'Sacrifice'])
