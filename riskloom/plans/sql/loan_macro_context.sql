-- The macro values of each loan's issue month.
-- uses: loans_processed
SELECT row_id, issue_month_start, unemployment_rate, cpi_inflation_proxy, fed_funds_rate_avg FROM loans_processed
