SELECT * FROM ms_m_status
