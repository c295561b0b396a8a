-- Training users and users to score; a user who is both has two rows.
SELECT 'train' AS cohort, uid, age_group FROM age_train
UNION ALL
SELECT 'test', uid, NULL FROM age_test
