-- uses: account_rolling_yoy
SELECT crm_account_id, month_start, {{ yoy_@ }} FROM account_rolling_yoy
