-- The accepted loan records, typed.
-- uses: accepted_records
SELECT file_id,
       field['issue_month'] AS issue_month,
       number[if('loan_amount' IN header, 'loan_amount', 'loan_amnt')] AS loan_amount,
       number[if('interest_rate' IN header, 'interest_rate', 'int_rate')] AS interest_rate,
       field['term'] AS term,
       number['installment'] AS installment,
       number['balance'] AS balance,
       field['grade'] AS grade,
       field['sub_grade'] AS sub_grade,
       field['loan_status'] AS loan_status,
       field['loan_purpose'] AS loan_purpose,
       field['application_type'] AS application_type,
       field['disbursement_method'] AS disbursement_method,
       field['state'] AS state,
       field['homeownership'] AS homeownership,
       field['verified_income'] AS verified_income,
       number['emp_length'] AS emp_length,
       number[if('annual_income' IN header, 'annual_income', 'annual_inc')] AS annual_income,
       number['debt_to_income'] AS debt_to_income,
       number['annual_income_joint'] AS annual_income_joint,
       field['verification_income_joint'] AS verification_income_joint,
       number['debt_to_income_joint'] AS debt_to_income_joint,
       number['months_since_last_delinqu'] AS months_since_last_delinqu,
       number['months_since_90d_late'] AS months_since_90d_late,
       number['num_accounts_120d_past_due'] AS num_accounts_120d_past_due,
       number['num_historical_failed_to_pay'] AS num_historical_failed_to_pay,
       number['account_never_delinqu_percent'] AS account_never_delinqu_percent
FROM (SELECT *, map(header, [if(isfinite(x), x, NULL) FOR x IN try_cast(map_values(field) AS DOUBLE[])]) AS number
      FROM accepted_records WHERE dataset = 'loan_files')
