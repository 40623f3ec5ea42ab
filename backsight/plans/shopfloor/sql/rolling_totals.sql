-- uses: account_rolling_yoy
SELECT crm_account_id, month_start, {{ rolling_12m_@ }} FROM account_rolling_yoy
