-- Invoice lines billing more than one in-scope instalment of the year.
SELECT * FROM (${coverage}) c WHERE n > 1
